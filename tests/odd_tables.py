"""Small input tables covering edge cases. All data, including malformed rows, is synthetic."""

import datetime
import json
import math
from random import Random

import numpy as np

from tests.support import make_store, report, write_table

FIRST_DATE = datetime.date(2019, 10, 20)
N_DAYS = 160
SKEWED_STORE = 7
TIMESTAMP = datetime.datetime(2020, 5, 1)

HISTORY_LINES = [
    "﻿Store,DayOfWeek,Date,Sales,Customers,Open,Promo,StateHoliday,SchoolHoliday",
    '1,3,2020-01-01,100,10,1,0,"a",0',
    '"2","4","2020-01-02","400","","","1","","1"\r',
    "1,4,2020-01-02,400,,1,1,0,0",
    "1,4,2020-01-02,400,,1,1,0,0",
    "3,6,2020-02-29,70,7,1,0,0,0",
    "9,4,2020-01-02,50,5,1,1,0,0",
    "1,7,2020-01-05,0,0,0,0,0,0",
    "-1,1,2020-01-06,-999999999999999999,1,1,0,0,0",
    "",
    "\r",
    "1,4,2020-01-02,400,4,1,1,0,0\r\r",
    "1,7,2021-02-29,5,1,1,0,0,0",
    "1,4,2020-1-2,5,1,1,0,0,0",
    "1,4,2020-01-02,+5,1,1,0,0,0",
    "1,4,2020-01-02, 5,1,1,0,0,0",
    "1,4,2020-01-02,٥,1,1,0,0,0",
    "1,4,2020-01-02,1000000000000000000,1,1,0,0,0",
    '1,4,2020-01-02,"5,1,1,0,0,0',
    '1,4,2020-01-02,5,1,1,0,"0"x,0',
    "1,4,2020-01-02,5,1,1,0,A,0",
    "1,4,2020-01-02,5,1,1,0,0",
    "1,4,2020-01-02,5,1,1,0,0,0,",
    ";".join(["1,4,2020-01-02,5,1,1,0,0,0"] * 1200),
]
STORE_LINES = [
    "Store,StoreType,Assortment",
    '1,"d","a",100,3,2018,1,14,2018,"Mar,Jun,Sept,Dec"',
    '2,a,c,,,,0,,,""\r',
    "3,b,b,12.5,01,1999,1,53,2015, Jan\\ ",
    "1,c,a,300,,,0,,,",
    "4,e,a,100,,,0,,,",
    "5,a,a,1e3,,,0,,,",
    "6,a,a,100,13,2018,0,,,",
    "7,a,a,100,,,1,00,2018,",
    "8,a,a,100,,,1,1,2018,Jan,Apr",
]
REQUEST_LINES = [
    "Id,Store,DayOfWeek,Date,Open,Promo,StateHoliday,SchoolHoliday",
    '1,1,4,2020-03-05,,1,"0",0',
    "1,2,4,2020-03-05,0,1,,0\r",
    "2,S-17,4,2020-03-05,1,1,0,0",
    "3,1,8,2020-03-05,1,1,0,0",
    "Id,Store,DayOfWeek,Date,Open,Promo,StateHoliday,SchoolHoliday",
]
SETTINGS = [
    '{"epsilon": 4, "gamma": "auto"}',
    '{"epsilon": "4", "gamma": 1e1, "Gamma": 3}',
    '{"learning_rate": 0.25,\n "max_depth": 12, "gamma": "11", "reg_alpha": 2}',
    '{"max_depth": 12.0, "predict_logs": "true", "nested": {"epsilon": 1}}',
    json.dumps({"hidden_features": list(range(400)), "predict_logs": False}),
    '{"hidden_features": [100, null]}',
    '{"hidden_features": [1.5]}',
    '{"hidden_features": []}',
    '{"other": [NaN, -Infinity], "epsilon": 2}',
    '{"other": ["NaN", 1e999], "epsilon": 1e-400, "gamma": 1' + "0" * 45 + "}",
    '{"epsilon": 4} and more',
    '{"epsilon": 4',
    "[1]",
]
LEADERBOARDS = [
    '{"svr": {"score": 0.2}, "linear": {"hyper_parameters": {}, "score": 0.2}}',
    '{\n  "network": {"score": Infinity},\n  "other": {"score": 3},\n  "svr": {"score": NaN}\n}\n',
    '{"svr": {"score": "0.1"}, "linear": null, "network": {"score": true}, "x": "{\\"score\\":1}"}',
    "{ }",
    '{"svr": {"score": 0.2}',
    '{"svr": {"score": 0.2}} {}',
    '[{"svr": {"score": 0.2}}]',
    "",
    None,
]


def write_edge_case_tables(data_dir) -> str:
    rng = Random(11)
    history = _make_history(rng)
    tables = {
        "store_days": history,
        "stores": _make_stores(),
        "future_days": _make_requests(rng),
        "csv_lines": _make_csv_lines(),
        "split_picks": _make_split_assignments(rng),
        "search_trials": _make_trials(rng),
        "leaderboard_files": [
            {"saved_at": TIMESTAMP, "body": body} for body in LEADERBOARDS
        ],
        "training_losses": _make_losses(rng),
        "saved_models": _make_models(),
    }
    for name, records in tables.items():
        write_table(data_dir, name, records)
    return str(data_dir)


def _date(offset: int) -> datetime.date:
    return FIRST_DATE + datetime.timedelta(days=offset)


def _make_history(rng: Random) -> list[dict]:
    base_offsets = [offset for offset in range(N_DAYS) if offset != 30]
    offsets_by_store = {
        1: base_offsets,
        2: [*range(10), *range(35, 95), *range(120, N_DAYS)],
        3: base_offsets[:140],
        4: [77],
        5: [70, 71],
        SKEWED_STORE: [*range(20), *range(50, N_DAYS)] * 3 + [100] * 200,
        11: base_offsets[20:],
        98: range(N_DAYS - 20, N_DAYS),
        99: base_offsets[:70],
    }
    rows = []
    for store, offsets in offsets_by_store.items():
        for offset in offsets:
            date, promo = _date(offset), offset // 7 % 2
            base_sales = (
                (1000 + 40 * store) * (1 + 0.4 * promo) * (1 + 0.05 * date.weekday())
            )
            row = report(
                store, date, round(base_sales * rng.uniform(0.95, 1.05)), promo=promo
            )
            row["customers"] = None if store == 3 else row["sales"] // 9
            row["school_holiday"] = int(60 < offset < 75)
            if store not in (4, 5) and rng.random() < 0.15:
                row |= rng.choice(_make_edge_case_overrides(row))
            rows.append(row)
    ids = rng.sample(range(-(2**62), 2**62, 2**20), len(rows))
    return [{"row_id": row_id, **row} for row_id, row in sorted(zip(ids, rows))]


def _make_edge_case_overrides(row: dict) -> list[dict]:
    late_arrival = {"received_at": row["received_at"] + datetime.timedelta(days=40)}
    return [
        *[{"sales": sales} for sales in (None, 0, -5)],
        *[{"is_open": flag} for flag in (None, 0, 2)],
        *[{"state_holiday": code} for code in (None, "", "a", "b", "c", "A", " b")],
        {"is_open": 0, "sales": 0},
        {"customers": None},
        {"customers": -1},
        {"day_of_week": 9},
        late_arrival,
        late_arrival,
    ]


def _make_stores() -> list[dict]:
    def make_competition(month, year) -> dict:
        return {
            "competition_open_since_month": month,
            "competition_open_since_year": year,
        }

    def make_promo2(week, year, interval) -> dict:
        start_fields = {"promo2_since_week": week, "promo2_since_year": year}
        return {"promo2": 1, "promo_interval": interval, **start_fields}

    return [
        make_store(
            1,
            competition_distance=math.nan,
            **make_competition(1, 2020),
            **make_promo2(53, 2019, "Mar,Sept"),
        ),
        make_store(
            2,
            store_type="b",
            **make_competition(0, 2010),
            **make_promo2(1, 2020, " MARCH , november,Okt,"),
        ),
        make_store(
            3,
            store_type="e",
            competition_distance=100.0,
            **make_promo2(None, 2018, "quarterly"),
        ),
        make_store(
            4, assortment="A", competition_distance=None, **make_competition(6, 1900)
        ),
        make_store(
            5,
            competition_distance=9000.5,
            promo_interval="Jan",
            **make_competition(5, None),
        ),
        make_store(
            SKEWED_STORE,
            assortment="c",
            **make_competition(12, 2019),
            **make_promo2(54, 2015, ""),
        ),
        make_store(
            11,
            store_type="d",
            competition_distance=760.0,
            **make_competition(2, 10_000),
        ),
        make_store(50, store_type="d ", competition_distance=1200.0),
    ]


def _make_requests(rng: Random) -> list[dict]:
    return [
        report(
            store,
            _date(offset),
            None,
            promo=offset % 2,
            is_open=rng.choice([1, 1, 0, None]),
        )
        | {"state_holiday": rng.choice(["0", "0", "b", None, "B"])}
        for store in (1, 1, 3, 4, SKEWED_STORE, 50, 1234)
        for offset in (*range(N_DAYS, N_DAYS + 9), 400)
    ]


def _make_csv_lines() -> list[dict]:
    files = {
        (1, "train.csv"): HISTORY_LINES + HISTORY_LINES[1:4] * 80,
        (1, "store.csv"): STORE_LINES,
        (1, "test.csv"): REQUEST_LINES,
        (1, "sample_submission.csv"): ["Id,Sales"],
        (2, "train.csv"): HISTORY_LINES[:5],
        (2, "store.csv"): [STORE_LINES[0], STORE_LINES[2]],
        (3, "train.csv"): HISTORY_LINES[:3],
        (3, "Store.csv"): STORE_LINES,
        (4, "notes.txt"): ["", ""],
    }
    return [
        {
            "delivery_id": delivery_id,
            "file_name": name,
            "line_no": line_no,
            "line_text": text,
        }
        for (delivery_id, name), lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]


def _make_split_assignments(rng: Random) -> list[dict]:
    batches = [
        (store, batch_no)
        for store in (1, 2, SKEWED_STORE, 99)
        for batch_no in range(12)
    ]
    rows = [
        ("fair", *batch, rng.choice(["train", "train", "test"])) for batch in batches
    ] * 2
    rows += [("Fair", 1, 0, "train"), ("Fair", 1, 0, "Test"), ("idle", 1, 0, "spare")]
    rows += [("untrained", 1, 1, "test"), ("clash", 1, 0, "train")]
    rows += [("clash", 555, 0, "train"), ("clash", 555, 0, "test")]
    return [dict(zip(("split_name", "store", "batch_no", "side"), row)) for row in rows]


def _make_trials(rng: Random) -> list[dict]:
    scores = [0.1, 0.1, 0.2, 1e300, None, math.nan, math.inf, -math.inf]
    trials = [
        {
            "run_id": run_id,
            "model": model,
            "trial_no": trial_no,
            "params": rng.choice(SETTINGS),
            "score": None if model == "" else rng.choice(scores),
            "finished_at": TIMESTAMP + datetime.timedelta(hours=rng.randrange(3)),
        }
        for run_id in (1, 2, 4, 5, 20)
        for model in ("svr", "linear", "Linear", "réseau profond", '../"x"', "")
        for trial_no in range(
            1, 200 if (run_id, model) == (1, "svr") else rng.randint(1, 4)
        )
    ]
    return trials + trials[::3]


def _make_losses(rng: Random) -> list[dict]:
    losses = [0.5, 0.5, 0.4, 0.3, 0.6, 0.7, 0.9, None, math.nan, math.inf, -math.inf]
    rows = [
        {
            "fit_id": fit_id,
            "step_no": step * stride,
            "epoch_no": 1,
            "val_loss": rng.choice(losses),
        }
        for fit_id, stride in enumerate([100, 30_000, 100_000] * 20)
        for step in range(rng.randint(1, 9))
    ]
    return [
        *rows,
        *rows[::4],
        {"fit_id": 99, "step_no": 0, "epoch_no": 1, "train_loss": 1.0},
    ]


def _make_models() -> list[dict]:
    rng = np.random.default_rng(3)

    def make_layer(n_inputs: int, n_outputs: int) -> dict:
        weights = rng.normal(size=(n_inputs, n_outputs)).tolist()
        return {"weights": weights, "biases": rng.normal(size=n_outputs).tolist()}

    networks = [
        [make_layer(12, 1)],
        [make_layer(12, 5), make_layer(5, 4), make_layer(4, 1)],
        [make_layer(27, 1)],
        [make_layer(12, 5), make_layer(4, 1)],
        [make_layer(12, 2)],
        [make_layer(12, 1) | {"biases": [None]}],
        [make_layer(12, 1) | {"weights": [[1.0]] * 11 + [None]}],
        [make_layer(12, 1), None],
        [],
    ]
    return [
        {"model": "network", "saved_at": TIMESTAMP, "layers": layers}
        for layers in networks
    ]
