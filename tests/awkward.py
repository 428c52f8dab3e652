"""Generate test tables with edge cases and data skew. All injected values, including malformed ones, are synthetic."""

import json
import random
import shutil
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq

from staylens.schema import ATTRIBUTES, KEY

EDGE_CASE_TEXTS = [
    "",
    " padded ",
    "No ",
    "No \nservice",
    "None",
    'a "quoted", comma',
    "two\r\nlines",
    "back\\slash'",
    "${env:HOME}",
    "a.b`c",
    "\uff5e wide",
    "\U0001f4de astral",
]
_UNCHANGED_TABLES = (
    "export_archives",
    "column_notes",
    "model_inputs",
    "model_weights",
    "model_trees",
)


def write_edge_case_tables(source: str, target: str) -> None:
    for name in _UNCHANGED_TABLES:
        shutil.copyfile(f"{source}/{name}.parquet", f"{target}/{name}.parquet")
    mutators = {
        "subscribers": _mutate_subscribers,
        "subscriber_exports": _mutate_exports,
        "score_requests": _mutate_requests,
        "past_scores": _scores,
        "past_searches": _mutate_searches,
        "past_sweeps": _mutate_sweeps,
    }
    for name, mutate in mutators.items():
        table = pq.read_table(f"{source}/{name}.parquet")
        rows = table.to_pylist()
        rng = random.Random(name)
        mutate(rows, rng)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), f"{target}/{name}.parquet"
        )


def _mutate_subscribers(rows: list[dict], chance: random.Random) -> None:
    complete_rows = [row for row in rows if None not in row.values()]
    for row in complete_rows[1 : len(rows) // 3]:
        row.update({name: complete_rows[0][name] for name in ATTRIBUTES})
    remaining_rows = complete_rows[len(rows) // 3 :]
    for text in EDGE_CASE_TEXTS:
        remaining_rows.pop().update({KEY: f"id{text}", "contract": text})
    for name in [*ATTRIBUTES, "churn"]:
        remaining_rows.pop()[name] = None
    remaining_rows.pop().update(dict.fromkeys([*ATTRIBUTES, "churn"]))
    remaining_rows.pop().update(tenure=0, total_charges=0.0)
    chance.choice(remaining_rows).update(monthly_charges=1e5)


def _mutate_exports(rows: list[dict], chance: random.Random) -> None:
    lines = list({row["line_id"]: row for row in rows}.values())
    for line in lines[: len(lines) // 3]:
        line[KEY] = "reseller"
    for text in [
        *EDGE_CASE_TEXTS,
        " ",
        "-0",
        "1.",
        ".5",
        "1e3",
        "12\n",
        "\u0661\u0662",
    ]:
        for name in ("payment_method", "partner", "total_charges"):
            chance.choice(lines)[name] = text
    lines[-1].update(
        {name: None for name in lines[-1] if name not in ("line_id", "exported_at")}
    )
    rows[:] = lines + chance.choices(lines, k=100)


def _mutate_requests(rows: list[dict], chance: random.Random) -> None:
    record = dict.fromkeys(ATTRIBUTES, False) | {
        "tenure": 3,
        "monthly_charges": 70,
        "total_charges": 1.5e300**0.01,
    }
    record |= {
        "gender": "Male",
        "internet_service": "DSL",
        "contract": "One year",
        "payment_method": "Mailed check",
    }

    def make_payload(**overrides) -> str:
        return json.dumps({name: [value] for name, value in record.items()} | overrides)

    payloads = [make_payload(contract=[text]) for text in EDGE_CASE_TEXTS]
    payloads += [
        make_payload(tenure=entry)
        for entry in ([3.0], ["3"], [True], [[3]], [None], [], [3, 4], None, {}, [-7])
    ]
    payloads += [
        make_payload(gender=[1]),
        make_payload(partner=[0]),
        make_payload(total_charges=[1e-7]),
        make_payload(Gender={"a": 1}),
    ]
    payloads += [
        make_payload() + " and more",
        f"[{make_payload()}]",
        make_payload().replace('"', "'"),
        "",
        "null",
        "{}",
        "7",
    ]
    payloads += [
        f"\n {make_payload()}\n",
        json.dumps(dict.fromkeys(ATTRIBUTES, [])),
        make_payload(_corrupt="x"),
    ]
    for index, text in enumerate(payloads):
        request = {
            "request_id": -1 - index,
            "caller_id": None,
            "sent_at": datetime(2025, 1, 1),
            "payload": text,
        }
        rows += [request] * chance.randint(1, 3)
    rows += [rows[0]] * (len(rows) // 2)


def _scores(rows: list[dict], chance: random.Random) -> None:
    for row in chance.sample(rows, len(rows) // 3):
        row["probability"] = 0.5
    for row in rows[: len(rows) // 3]:
        row[KEY] = rows[-1][KEY]
    degenerate_cases = [
        ("only one", 0.3, True),
        ("no outcome", 1.0, None),
        ("no score", None, True),
    ]
    degenerate_cases += [("no leavers", 0.15, False)] * 3
    for index, values in enumerate(degenerate_cases):
        overrides = dict(zip(("model_name", "probability", "churn"), values))
        rows.append(rows[0] | {"score_id": -1 - index, KEY: None} | overrides)


def _mutate_searches(rows: list[dict], chance: random.Random) -> None:
    logistic_rows = [row for row in rows if row["model_name"] == "logistic"]
    for row, c in zip(logistic_rows, [0.5, 0.0005, 2e7, None]):
        row["param_c"] = c
    rows.append(
        chance.choice(rows)
        | {"candidate_id": -1, "search_id": -1, "model_name": "unheard of"}
    )


def _mutate_sweeps(rows: list[dict], chance: random.Random) -> None:
    rows += [{"sweep_id": -1, "k": k, "loss": 100.0 - k} for k in range(4, 9)]
    rows += [{"sweep_id": -2, "k": k, "loss": chance.random()} for k in (4, 6, 8)]
    rows += [{"sweep_id": -3, "k": 4, "loss": None}]
