"""Small input tables full of odd rows. All of it, the damaged CSV and JSON included, is made up for the tests."""

import json
import random
from datetime import UTC, datetime, timedelta
from math import inf, nan

from riskloom.schema import (
    ATTRIBUTE_COLUMNS,
    CATEGORICAL_COLUMNS,
    FEATURES,
    FLAG_COLUMNS,
    NUMERIC_COLUMNS,
)

HEADER = ",".join(["LoanID", *ATTRIBUTE_COLUMNS, "Default"])

_NUMBERS = [
    None,
    nan,
    inf,
    -inf,
    0.0,
    -0.0,
    -3.5,
    1e12,
    *(float(value) for value in range(1, 40)),
]
_FLAGS = ["Yes", "No", "Yes", "No", " YES ", "\u00a0no\x1f", "maybe", "", " ", None]
_LEVELS = [
    "Car",
    " car\t",
    "Home repair",
    "",
    "\u3000",
    None,
    "it's \\ `${x}`",
    "\uff5e",
    "\U0001f600",
    "CAFÉ",
    "Дом",
]
_START = datetime(2025, 1, 30, 23, 59, 59, tzinfo=UTC)


def generate_edge_case_tables():
    """Return deterministic rows for every input table, keyed by table name."""
    rng = random.Random(7)
    return {
        "dataset_lines": _generate_dataset_lines(rng),
        "loan_applications": _generate_loan_applications(rng),
        "incoming_applications": _generate_incoming_applications(rng),
        "feature_rows": _generate_feature_rows(rng),
        "label_rows": [
            {"row_no": row_no, "defaulted": rng.choice([0, 0, 0, 1, 1, 7])}
            for row_no in range(5, 130)
        ],
        "run_scores": _generate_run_scores(rng),
        "training_runs": _generate_training_runs(rng),
        "run_metrics": _generate_run_metrics(rng),
        "metric_files": _generate_metric_files(rng),
        "boost_losses": _generate_boost_losses(rng),
        "saved_models": _generate_saved_models(),
        "tree_nodes": _generate_tree_nodes(),
    }


def _random_timestamp(rng, days=4):
    return _START + timedelta(days=rng.randrange(days), seconds=rng.randrange(2))


def _random_attributes(rng):
    pools = (
        dict.fromkeys(NUMERIC_COLUMNS, _NUMBERS)
        | dict.fromkeys(FLAG_COLUMNS, _FLAGS)
        | dict.fromkeys(CATEGORICAL_COLUMNS, _LEVELS)
    )
    return {name: rng.choice(pool) for name, pool in pools.items()}


def _generate_dataset_lines(rng):
    def build_loan_line(loan_id):
        numbers = [
            rng.choice(["NA", " 7 ", '"2.5"', "-0", "0", "1e2", ".5", "3."])
            for _ in NUMERIC_COLUMNS
        ]
        flags = [rng.choice(["Yes", "No", " no ", "True", ""]) for _ in FLAG_COLUMNS]
        levels = [
            rng.choice(["Car", "CAR ", '"Debt, mixed"', '"a ""b"""', " ", "None", '""'])
            for _ in CATEGORICAL_COLUMNS
        ]
        return ",".join(
            [
                str(loan_id),
                *numbers,
                *flags,
                *levels,
                rng.choice(["0", "0", "0", "1", " +1", "2", ""]),
            ]
        )

    loans = [build_loan_line(loan_id) for loan_id in range(150)]
    invalid_numbers = [
        "1d",
        "0x10",
        "1e999",
        "inf",
        "\t5",
        "1 2",
        "1e",
        ".",
        "-",
        "1_000",
        "٣",
        " NA",
        " ",
    ]
    files = {
        "a.csv": [
            HEADER,
            *loans[:100],
            loans[3],
            loans[4].upper().replace("NONE", "None"),
        ],
        "b.csv": [
            "\ufeff" + HEADER,
            *loans[90:],
            "",
            "1,2",
            loans[0] + ",",
            '1,"2',
            '1,2"3',
            '1,"2"3',
            ' "1",2',
        ],
        "odd names.csv": [
            '" Has Co-Signer ",DTIRatio,AGE,age,"x ""y""/1Z",,Default',
            "True,1,2,x,a,,0",
            "false,1.5,3",
        ],
        "bad numbers.csv": [
            "age,loan_id",
            *(f"{text},1" for text in invalid_numbers),
            "1,1.0",
            "1,9223372036854775808",
        ],
        "wide label.csv": ["default", "2147483648", "-2147483648"],
        "header only.csv": [HEADER],
        "empty header.csv": ["", "1,2"],
        "broken header.csv": ['a,"b', "1,2"],
    }
    lines = [
        (name, line_no, text)
        for name, texts in files.items()
        for line_no, text in enumerate(texts, start=1)
    ]
    lines.append(("no header.csv", 2, loans[0]))
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, line_no, text in lines
    ]


def _generate_loan_applications(rng):
    ids = [None, *[7] * 30, *range(60)]
    labels = [0, 0, 0, 1, 1, 2, None]
    loans = [
        {
            "loan_id": rng.choice(ids),
            **_random_attributes(rng),
            "defaulted": rng.choice(labels),
        }
        for _ in range(170)
    ]
    loans += [
        {**loans[0], "loan_id": 100 + i, "loan_purpose": f"rare {i}", "defaulted": 0}
        for i in range(45)
    ]
    loans += [loans[1]] * 60 + [
        {**loan, "education": f" {loan['education']} "} for loan in loans[:20]
    ]
    rng.shuffle(loans)
    return [{"row_no": 3 * i - 50, **loan} for i, loan in enumerate(loans)]


def _generate_incoming_applications(rng):
    ids = [None, *[7] * 25, *range(40, 90)]
    messages = [
        {
            "message_id": message_id,
            "submitted_at": _random_timestamp(rng),
            "loan_id": rng.choice(ids),
            **_random_attributes(rng),
        }
        for message_id in range(140)
    ]
    for message in messages[::9]:
        message["loan_purpose"] = rng.choice(["Boat", " BOAT", "rare 3", "x" * 5000])
    return rng.sample(messages + messages[:25], 165)


def _generate_feature_rows(rng):
    rows = []
    for row_no in range(120):
        split = rng.choice(["train", "train", "train", "test", "Train"])
        values = {
            name: rng.choice([None, nan, inf] if rng.random() < 0.02 else _NUMBERS[8:])
            for name in FEATURES
        }
        values["loan_term"] = 0.1 if split == "train" else rng.choice([2.0, None])
        rows.append({"row_no": row_no, "split": split, **values})
    return rows


def _generate_run_scores(rng):
    scorers = {
        "busy": lambda label: rng.random() * 0.8 + 0.2 * label,
        "stepped": lambda label: min(1.0, (rng.randrange(45) + 12 * label) / 50),
        "narrow": lambda label: 0.5 + (rng.random() + label / 2 - 0.7) * 1e-9,
        "inverse": lambda label: 0.9 - 0.5 * label - rng.random() / 4,
        "constant": lambda label: 0.5,
        "wild": lambda label: rng.choice(
            [None, nan, inf, -2.0, 3.0, 0.0, -0.0, 1.0, 0.07, 0.29, 0.57]
        ),
    }
    rows = []
    for run_id, scorer in scorers.items():
        for _ in range(300 if run_id == "busy" else 90):
            label = rng.choice([0, 0, 0, 0, 0, 1, 1, 1, 5, None])
            loan_id = rng.choice([None, *[7] * 30, *range(70)])
            rows.append(
                (
                    run_id,
                    loan_id,
                    label,
                    scorer(label == 1),
                    _random_timestamp(rng, 30 if run_id == "busy" else 3),
                )
            )
    rows += [
        ("equal j", n, label, 1 - n / 10, _START)
        for n, label in enumerate([1, 0, 1, 0])
    ]
    rows += [("only repaid", 1, 0, 0.7, _START)] * 3 + [
        ("one row", 2, 1, 0.2, _START),
        ("unusable", 3, 1, nan, _START),
    ]
    return [
        dict(zip(["run_id", "loan_id", "defaulted", "score", "scored_at"], row))
        for row in rows + rows[:20]
    ]


def _generate_training_runs(rng):
    def random_param():
        name = rng.choice(["C", "c", "depth", None])
        value = rng.choice(["0.1", "0.10", "1e999", " 4", "1d", None])
        return (
            {"param_name": name, "param_value": value} if rng.random() < 0.9 else None
        )

    return [
        {
            "run_id": f"run {run_no}",
            "experiment": rng.choice(["boost"] * 6 + ["logit"]),
            "model_name": f"model {run_no % 5}",
            "run_status": rng.choice(["FINISHED"] * 8 + ["finished", "FAILED"]),
            "started_at": _START,
            "finished_at": _random_timestamp(rng) if run_no % 17 else None,
            "params": (
                [random_param() for _ in range(rng.randrange(6))]
                if run_no % 11
                else None
            ),
        }
        for run_no in range(130)
    ]


def _generate_run_metrics(rng):
    names = ["roc_auc", "roc_auc_optimal"] * 4 + [
        "optimal_threshold",
        "f1_score",
        "f1_score_optimal",
        "ROC_AUC",
    ]
    names += [
        f"class_macro avg_{name}"
        for name in ("precision", "recall", "f1-score", "support")
    ]
    names += ["class_a_recall_support", "class__recall", "class_1_recall\n", "accuracy"]
    rows = [
        {
            "run_id": f"run {rng.choice([*[3] * 50, *range(5, 140)])}",
            "metric_name": rng.choice(names),
            "metric_value": rng.choice(
                [None, nan, inf, *(step / 40 for step in range(40))]
            ),
            "logged_at": _random_timestamp(rng, 2),
        }
        for _ in range(1200)
    ]
    return rows + rows[:50]


def _generate_metric_files(rng):
    def random_body():
        values = [
            None,
            nan,
            inf,
            "0.5",
            True,
            [0.5],
            {"a": 1},
            1,
            *(step / 4 for step in list(range(4)) * 8),
        ]
        keys = [
            "roc_auc",
            *rng.sample(
                [
                    "threshold",
                    "accuracy",
                    "precision",
                    "recall",
                    "f1",
                    "f1_score",
                    "F1",
                ],
                5,
            ),
        ]
        metadata = {
            "model_name": f"model {rng.randrange(70)}",
            "run_id": f"run {rng.randrange(140)}",
        }
        return json.dumps(
            metadata | {key: rng.choice(values) for key in keys},
            indent=rng.choice([None, 2]),
        )

    valid_json = r'{"model_name": "a \"b\" \\ é", "run_id": "run 1", "roc_auc": 1e-3}'
    malformed = [
        "",
        "null",
        "{}",
        f"[{valid_json}]",
        valid_json[:-1],
        valid_json + " x",
        valid_json + "]}",
    ]
    malformed += [valid_json + valid_json, f"{valid_json},{valid_json}"]
    malformed += [
        valid_json.replace('"', "'"),
        '{"model_name": 5, "run_id": "run 1"}',
        '{"model_name": "a", "run_id": null}',
    ]
    bodies = [*(random_body() for _ in range(160)), f" {valid_json}\n", *malformed]
    return [
        {"file_id": file_id, "written_at": _random_timestamp(rng, 2), "body": text}
        for file_id, text in enumerate(bodies)
    ]


def _generate_boost_losses(rng):
    curves = {
        "late low": {
            round_no: 0.1 if round_no == 140 else 0.5 + abs(round_no - 20) / 1000
            for round_no in range(1, 150)
        },
        "just in time": {
            round_no: 0.4 if round_no == 51 else 0.5 for round_no in range(1, 101)
        },
        "gaps": {-3: 0.7, 1: 0.6, 5: nan, 64: 0.6, 500: 0.2, 2_147_483_647: 0.3},
        "noisy": {
            round_no: rng.choice([None, inf, 0.4, 0.5, 0.6])
            for round_no in range(1, 70)
        },
        "unusable": {1: nan, 2: None},
    }
    rows = [
        {"run_id": run_id, "round_no": round_no, "train_loss": 0.5, "test_loss": loss}
        for run_id, curve in curves.items()
        for round_no, loss in curve.items()
    ]
    return rng.sample(rows + rows[::7], len(rows + rows[::7]))


def _generate_saved_models():
    def build_terms(*entries):
        fields = ["source_column", "category_level", "center", "spread", "weight"]
        return [entry and dict(zip(fields, entry)) for entry in entries]

    valid_terms = build_terms(
        ("age", None, 20.0, 10.0, 0.5),
        ("age", None, 5.0, 0.0, -0.01),
        ("has_mortgage", None, 0.4, 0.5, 0.3),
        ("education", "car", 0.2, 0.4, -0.7),
        ("education", "it's \\ `${x}`", 0.1, 0.3, 0.9),
        ("loan_purpose", "", 0.1, 0.3, 0.2),
        None,
    )
    models = [
        ("linear", valid_terms),
        ("linear", []),
        ("linear", None),
        ("linear", build_terms(("income", None, nan, 1.0, 1.0))),
        ("forest", []),
        ("boost", []),
        ("boost", None),
        ("forest", []),
        ("other", []),
    ]
    return [
        {
            "model_id": model_id,
            "model_name": kind,
            "model_kind": kind,
            "intercept": model_id / 8,
            "threshold": 0.5,
            "terms": terms,
        }
        for model_id, (kind, terms) in enumerate(models, start=-1)
    ]


def _generate_tree_nodes():
    valid_tree = [
        (1, "age", 20.0, True),
        (2, 0.25),
        (3, "loan_term", 0.1, None),
        (6, 0.5),
        (7, 0.75),
    ]
    invalid_tree = [
        (1, "age", 10.0, False),
        (2, "income", 9.0, True),
        (3, "age", 30.0, True),
        (4, nan),
        (6, 0.5),
    ]
    invalid_tree += [
        (7, "age", 35.0, True),
        (14, "unknown", 1.0, True),
        (15, "income", None, True),
        (30, 0.1),
        (31, 0.2),
    ]
    trees = {
        (3, 1): valid_tree,
        (3, 5): [(1, 0.5)],
        (4, 1): valid_tree,
        (4, 2): invalid_tree,
        (5, 1): [(2, 0.5)],
        (99, 1): valid_tree,
    }
    rows = []
    for (model_id, tree_no), nodes in trees.items():
        for node_no, *values in nodes:
            fields = (
                ["leaf_value"]
                if len(values) == 1
                else ["feature_name", "cut", "missing_left"]
            )
            rows.append(
                {
                    "model_id": model_id,
                    "tree_no": tree_no,
                    "node_no": node_no,
                    **dict(zip(fields, values)),
                }
            )
    return rows
