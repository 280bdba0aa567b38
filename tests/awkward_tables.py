"""The small test tables extended with edge-case rows. All added rows, including malformed text, are synthetic."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

from coppice.settings import FROZEN_CONFIGURATION
from coppice.sources.tables import SCHEMAS
from tests.helpers import read_records, write_with_reference_schema

NOON = datetime(2023, 3, 26, 12)
DEFAULT_CALL = {
    "age": 40,
    "job": "retired",
    "marital": "single",
    "education": "unknown",
    "in_default": "no",
    "balance": 0,
    "housing": "no",
    "loan": "no",
    "contact": "cellular",
    "call_day": 5,
    "call_month": "may",
    "duration": 100,
    "campaign": 1,
    "pdays": -1,
    "previous": 0,
    "poutcome": "unknown",
    "y": "no",
}
HEADER = (
    "age;job;marital;education;default;balance;housing;loan;contact;day;month;"
    "duration;campaign;pdays;previous;poutcome;y"
)
IDENTITY = {
    "dataset_sha256": "aa",
    "train_indices_sha256": "bb",
    "test_indices_sha256": "cc",
    "test_size": 0.2,
    "random_state": 42,
    "target_mapping": {"no": 0, "yes": 1},
}
RESULT = {
    "metrics": {
        "accuracy": 0.9,
        "error_rate": 0.1,
        "precision": 0.6,
        "recall": 0.5,
        "f1_score": 0.55,
        "roc_auc": 0.8,
    },
    "tree_complexity": {"depth": 10.9, "leaves": 20, "nodes": 39},
}


def make_contact(row_id: int, **overrides) -> dict:
    return {
        "row_id": row_id,
        "branch_id": 1,
        "called_at": NOON,
        "received_at": NOON,
        **DEFAULT_CALL,
        **overrides,
    }


def make_csv_line(**overrides) -> str:
    return ";".join(str(value) for value in {**DEFAULT_CALL, **overrides}.values())


def _contacts() -> list[dict]:
    cases = [
        {"age": 0},
        {"age": 120},
        {"age": 121},
        {"call_day": 31, "y": "yes"},
        {"pdays": -2},
        {"duration": 0},
        {"balance": 2**52 + 1, "y": "yes"},
        {"balance": -(2**52)},
        {"job": ""},
        {"job": None},
        {"job": "Retired"},
        {"job": "retired "},
        {"job": "o'clock\\"},
        {"marital": "unknown"},
        {"y": ""},
        {"y": None},
        {"y": "\U0001f600"},
        {"y": "ｙes"},
        {"called_at": None},
        dict.fromkeys(DEFAULT_CALL),
        dict.fromkeys(DEFAULT_CALL),
        {"branch_id": -(2**63)},
    ]
    rows = [make_contact(-i, **overrides) for i, overrides in enumerate(cases, 1)]
    same_feature_rows = [
        make_contact(2**62 + i, branch_id=2**40, y="yes" if i % 7 == 0 else "no")
        for i in range(700)
    ]
    return rows + rows[:4] + same_feature_rows + [make_contact(-100)] * 300


def _saved_split() -> list[dict]:
    entries = [
        (-1, "train", 4),
        (-1, "train", 2),
        (-2, "train", 0),
        (-2, "test", None),
        (-4, "train", 5),
        (-4, "train", 1),
    ]
    entries += [
        (-6, "Train", 0),
        (-7, "train", 3),
        (-8, "train", 0),
        (-19, None, None),
        (-22, "train", 1),
        (-999, "test", 1),
    ]
    entries += [(2**62 + i, "train" if i % 6 else "test", i % 5) for i in range(700)]
    return [
        dict(zip(("row_id", "side", "fold"), entry)) for entry in entries + entries[:3]
    ]


def _prospects() -> list[dict]:
    numeric_cols = ("age", "balance", "call_day", "campaign", "pdays", "previous")
    cases = [
        {"age": None},
        {"age": -7},
        {"job": None},
        {"poutcome": "Success"},
        {"balance": 2**62},
        dict.fromkeys(DEFAULT_CALL),
    ]
    cases += [{**dict.fromkeys(DEFAULT_CALL), **dict.fromkeys(numeric_cols, 0)}] + [
        {"poutcome": "success", "pdays": 90}
    ] * 150
    rows = [
        {**make_contact(0, **overrides), "prospect_id": -i, "listed_at": NOON}
        for i, overrides in enumerate(cases, 1)
    ]
    return rows + rows[:9]


def _contact_lines() -> list[dict]:
    quoted_line = ";".join(
        f'"{field}"' for field in make_csv_line(age=41, y="yes").split(";")
    )
    files = [
        ["﻿" + HEADER + "\r", make_csv_line(age="+040") + "\r", "", "\r", quoted_line],
        [
            HEADER,
            make_csv_line(age=40),
            make_csv_line(age="040", y="no"),
            make_csv_line(y="yes"),
        ],
        [HEADER, quoted_line, make_csv_line(age=41, y="yes")],
        [HEADER],
        [""],
        ["", HEADER, make_csv_line()],
        [HEADER, make_csv_line(age=50) + "\r\r", make_csv_line(y="yes")],
        [HEADER, "﻿" + make_csv_line(), make_csv_line(y="yes")],
        [HEADER, make_csv_line(job='""'), make_csv_line(age="x", y="")],
        [HEADER, make_csv_line(balance="1.5"), make_csv_line(age=121)],
        [HEADER, make_csv_line(age=121), make_csv_line(age="٣")],
        [HEADER, make_csv_line(balance="9" * 18), make_csv_line(balance="9" * 19)],
        [HEADER, make_csv_line(duration="5 "), make_csv_line(job="Retired")],
        [HEADER, make_csv_line(poutcome="x"), make_csv_line(job=" retired", y="maybe")],
        [
            HEADER,
            make_csv_line(age=20),
            make_csv_line(age=21, y="yes"),
            make_csv_line(y="maybe"),
        ],
        [
            HEADER,
            make_csv_line(job='re"tired'),
            make_csv_line(job='"a;b"'),
            make_csv_line() + ";",
            " ",
            HEADER,
        ],
        [
            HEADER,
            *(
                make_csv_line(balance=i, y="yes" if i % 9 == 0 else "no")
                for i in range(5000)
            ),
        ],
    ]
    return [
        {"file_id": -file_id, "line_no": line_no, "line_text": text}
        for file_id, lines in enumerate(files + files[:1], 1)
        for line_no, text in enumerate(lines, 1)
    ]


def make_tree_rows(
    tree_id: int, shape, node_ids, criterion: str = "gini"
) -> list[dict]:
    """Build linked node rows, root first, from ``shape``: ``(no, yes)`` for a leaf or ``[left, right]`` for a split."""
    node = {"node_id": next(node_ids), "tree_id": tree_id, "criterion": criterion}
    if isinstance(shape, tuple):
        return [
            {
                **node,
                "n_rows": max(int(sum(shape)), 1),
                "weight_no": float(shape[0]),
                "weight_yes": float(shape[1]),
            }
        ]
    left, right = (
        make_tree_rows(tree_id, child_shape, node_ids, criterion)
        for child_shape in shape
    )
    numeric_split = {"feature": "call_day", "threshold": 0.5}
    category_split = {"feature": "call_month", "category": "may"}
    split = numeric_split if len(right) % 4 == 1 else category_split
    totals = {
        name: left[0][name] + right[0][name]
        for name in ("n_rows", "weight_no", "weight_yes")
    }
    return [
        {
            **node,
            **split,
            **totals,
            "left_id": left[0]["node_id"],
            "right_id": right[0]["node_id"],
        },
        *left,
        *right,
    ]


def _tree_nodes() -> list[dict]:
    skewed_tree = (0, 9)
    for depth in range(80):
        skewed_tree = [(3 + depth % 4, depth % 3), skewed_tree]
    shapes = [
        (5, 5),
        [(2, 2), (3, 3)],
        [[(4, 0), (0, 4)], [(0, 4), (4, 0)]],
        skewed_tree,
        [(198, 0), [(1, 0), (0, 1)]],
    ]
    shapes.append([(1234567.0625, 0.0005), (2.5, 1.0015)])
    node_ids = count(-1, -1)
    return [
        row
        for i, shape in enumerate(shapes, 1)
        for row in make_tree_rows(-i, shape, node_ids)
    ]


def _predictions() -> list[dict]:
    rows = [
        (-1, "only", 1, "test", 1, 1, 0.5),
        (-2, "b", 1, "holdout", 0, 1, 1.0),
        (-3, "b", 1, "test", None, None, None),
    ]
    scores = [
        0.0,
        -0.0,
        5e-324,
        1e-300,
        0.5,
        0.5 + 2**-53,
        0.5 + 2**-31,
        1.0,
        1.5,
        -0.1,
        float("nan"),
        None,
    ]
    for model in ("zeta", "alpha", "weighted"):
        rows += [
            (-4, model, i, "test", i % 2, int(i % 3 == 0), scores[i * 7 % 24 // 2])
            for i in range(90)
        ]
    rows += [
        (-4, "alpha", 90, "test", None, 1, 0.1),
        (-4, "zeta", 90, "test", None, 0, 0.1),
        (-4, "zeta", 91, "test", 2, 0, 0.1),
    ]
    rows += [
        (-4, model, 92, "test", int(model == "zeta"), 1, 0.1)
        for model in ("zeta", "alpha", "weighted")
    ]
    columns = ("run_id", "model_name", "row_id", "side", "y_true", "y_pred", "score")
    return [dict(zip(columns, row)) for row in rows + rows[:20]]


def _searches() -> tuple[list[dict], list[dict]]:
    class_weights = [
        " null ",
        '"balanced"',
        '"Balanced"',
        '{"1": 10}',
        '{"1": 2.50}',
        '{"1": 1e2}',
        '{"1": "3"}',
        "[1, 2]",
        "{",
    ]
    cases = [
        {"run_id": -i, "study": "weight", "class_weight": text}
        for i, text in enumerate(class_weights, 1)
    ]
    for criterion in ("log_loss", "entropy", "gini"):
        cases += [
            {"study": "pruning", "criterion": criterion, "ccp_alpha": alpha}
            for alpha in (float("nan"), float("inf"), 0.1)
        ]
    cases += [
        {"study": "grid", "max_depth": depth, "candidate_order": 5 - i}
        for i, depth in enumerate((3, 9, None))
    ]
    defaults = {
        "run_id": -1,
        "candidate_order": 0,
        "criterion": "gini",
        "min_samples_split": 2,
        "min_samples_leaf": 1,
    }
    candidates = [
        {
            **defaults,
            "ccp_alpha": 0.0,
            "class_weight": "null",
            "candidate_id": -i,
            **overrides,
        }
        for i, overrides in enumerate(cases, 1)
    ]
    scores = dict.fromkeys(
        (
            "accuracy",
            "precision_score",
            "recall_score",
            "f1_score",
            "roc_auc",
            "train_f1",
        ),
        0.1,
    )
    return candidates, [
        {"candidate_id": row["candidate_id"], "fold": fold, **scores}
        for row in candidates
        for fold in (0, 0, 3, 7)
    ]


def _artifacts() -> list[dict]:
    def make_json(identity=IDENTITY, **overrides) -> str:
        return json.dumps(
            {
                "experiment_identity": identity,
                **RESULT,
                "configuration": dict(FROZEN_CONFIGURATION),
                **overrides,
            }
        )

    pruned = make_json(
        selected_model="b",
        comparison=[3, {"model": "a"}, {"model": "b", **RESULT}, {"model": "b"}],
    )
    baselines = [
        make_json(),
        make_json()
        .replace("42", "4.2e1")
        .replace('"no": 0', '"no": -0.0')
        .replace("0.2", "2E-1")
        .replace("aa", "\\u0061a"),
        make_json() + " trailing",
        make_json() + "]",
        make_json() + ", {}",
        make_json()[:-1],
        "[1]",
        "null",
        "",
        None,
        "{}",
        make_json(None),
        make_json([1]),
        make_json("{}"),
        make_json({}),
        make_json({**IDENTITY, "test_size": None, "extra": 1}),
        make_json({**IDENTITY, "random_state": "42"}),
        make_json({**IDENTITY, "target_mapping": {"no": False, "yes": True}}),
        make_json({**IDENTITY, "target_mapping": {"yes": 1.0, "no": 0, "maybe": None}}),
        make_json(configuration=[1]),
        make_json(
            configuration={
                **FROZEN_CONFIGURATION,
                "max_depth": "null",
                "ccp_alpha": False,
            }
        ),
        make_json(
            metrics={
                **RESULT["metrics"],
                "recall": "0.5",
                "a.b": 1e-7,
                "flag": True,
                "list": [1],
                "none": None,
            }
        ),
        make_json(metrics=[1, 2]),
    ]
    rows = []
    for run_id, baseline in enumerate(baselines, 1):
        payloads = {
            "split_manifest": make_json(),
            "baseline": baseline,
            "tuned": make_json(),
            "pruned": pruned,
            "weighted": make_json(),
        }
        rows += [
            (-run_id, name, NOON, payload)
            for name, payload in {**payloads, "report": None}.items()
        ]
    rows += [
        (-1, "tuned", NOON - timedelta(1), "old"),
        (-1, "weighted", NOON, "lower id"),
    ]
    rows += [
        (-100, "split_manifest", NOON, make_json({"test_size": 0.2})),
        (-100, "tuned", NOON, make_json()),
        (-101, "pruned", NOON, make_json()),
    ]
    columns = ("run_id", "artifact_name", "written_at", "payload")
    return [
        {"artifact_id": -i, **dict(zip(columns, row))} for i, row in enumerate(rows, 1)
    ]


def _metric_entries() -> list[dict]:
    raw_values = [
        "-20.9",
        " +1E3 ",
        "1e19",
        "1e999",
        "1e-999",
        "0x10",
        "1d",
        "\t1",
        "Infinity",
        "٣",
        "1_0",
        None,
        "0.5\n",
    ]
    rows = []
    for run_id, raw_value in enumerate(raw_values, 1):
        for model in ("baseline", "tuned", "extra"):
            rows += [
                (-run_id, model, metric, NOON, "0.5")
                for metric in ("accuracy", "f1_score", "depth", "Accuracy")
            ]
        rows += [
            (-run_id, "tuned", metric, NOON + timedelta(microseconds=1), raw_value)
            for metric in ("accuracy", "tree_depth")
        ]
    columns = ("run_id", "model_name", "metric", "written_at", "metric_text")
    return [
        {"entry_id": -i, **dict(zip(columns, row))} for i, row in enumerate(rows, 1)
    ]


def write_edge_case_tables(small_dir: str, output_dir: Path) -> str:
    candidates, fold_scores = _searches()
    edge_case_rows = {
        "contacts": _contacts(),
        "saved_split": _saved_split(),
        "prospects": _prospects(),
        "contact_lines": _contact_lines(),
        "tree_nodes": _tree_nodes(),
        "predictions": _predictions(),
        "candidates": candidates,
        "fold_scores": fold_scores,
        "artifacts": _artifacts(),
        "metric_entries": _metric_entries(),
    }
    for name in SCHEMAS:
        rows = read_records(small_dir, name) + edge_case_rows.get(name, [])
        random.Random(0).shuffle(rows)
        write_with_reference_schema(small_dir, output_dir, name, rows)
    return str(output_dir)


def write_empty_tables(small_dir: str, output_dir: Path) -> str:
    """Write an empty copy of every table except ``live_nodes``, which keeps the deployed trees."""
    for name in SCHEMAS:
        write_with_reference_schema(
            small_dir,
            output_dir,
            name,
            read_records(small_dir, name) if name == "live_nodes" else [],
        )
    return str(output_dir)
