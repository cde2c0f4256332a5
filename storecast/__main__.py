"""CLI entry point for `python -m storecast` and spark-submit."""

from storecast.cli import main

if __name__ == "__main__":
    main()
