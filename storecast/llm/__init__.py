"""Text corpus preprocessing for language model training.

| Module | Purpose |
|---|---|
| `html_text` | Main content extraction from web pages |
| `language` | Language identification |
| `quality`, `toxicity` | Quality and toxicity classification |
| `near_duplicates` | Exact and near-duplicate clustering |
| `decontamination` | Benchmark contamination detection |
| `bpe`, `token_counts` | Tokenization, and token counts per section or field |
| `chat` | Conversation packing with prefix trees |
| `records` | Token ID serialization to checksummed binary files |
| `alignment` | Token alignment between two tokenizers by byte span |
| `lexical_search` | Keyword-based document retrieval |
| `vector_search` | Maximum inner product search |
| `queries` | Queries that run each of these on the tables in a data directory |

Documents have `doc_id` (bigint) and `text` columns. Operators that add columns preserve all input
rows and columns, but overwrite any column with the same name as an output column. Other operators
read only the columns they specify.
"""
