"""Small test cases with hand-computed expected values. The stored results used as input are synthetic."""

from __future__ import annotations

import json
from datetime import timedelta
from itertools import count

from coppice.queries import archive, run_records, trees
from tests.awkward_tables import IDENTITY, NOON, make_contact, make_tree_rows
from tests.helpers import write_with_reference_schema


def write_artifacts_table(
    small_dir, output_dir, *artifacts: tuple[int, str, object]
) -> str:
    """Write an artifacts table from (run_id, name, payload) tuples, with timestamps increasing by one minute."""
    return write_with_reference_schema(
        small_dir,
        output_dir,
        "artifacts",
        [
            {
                "artifact_id": artifact_id,
                "run_id": run_id,
                "artifact_name": name,
                "written_at": NOON + timedelta(minutes=artifact_id),
                "payload": (
                    payload
                    if isinstance(payload, str)
                    else json.dumps(payload, indent=1)
                ),
            }
            for artifact_id, (run_id, name, payload) in enumerate(artifacts)
        ],
    )


def test_identity_mismatches(spark, small_dir, tmp_path):
    def make_payload(**overrides) -> dict:
        return {"experiment_identity": {**IDENTITY, "random_state": 42, **overrides}}

    data_dir = write_artifacts_table(
        small_dir,
        tmp_path,
        (1, "split_manifest", make_payload()),
        (1, "baseline", make_payload(random_state=42.0, note="extra")),
        (1, "tuned", make_payload(random_state="42", test_size=None)),
        (1, "pruned", make_payload()),
        (1, "pruned", json.dumps(make_payload()) + ', "end-of-document"'),
        (1, "weighted", {"experiment_identity": []}),
        (2, "baseline", make_payload()),
    )
    assert sorted(run_records.identity_mismatches(spark, data_dir).collect()) == [
        (1, "baseline", 1, "ok", []),
        (1, "pruned", 4, "unreadable", []),
        (1, "tuned", 2, "mismatch", ["random_state", "test_size"]),
        (1, "weighted", 5, "no_identity", []),
        (2, "baseline", 6, "no_manifest", []),
    ]


def test_artifact_metrics(spark, small_dir, tmp_path):
    comparison = [
        {"model": name, "metrics": {"recall": value}}
        for name, value in (("a", 0.1), ("b", 0.2), ("b", 0.3))
    ]
    data_dir = write_artifacts_table(
        small_dir,
        tmp_path,
        (
            1,
            "baseline",
            {
                "metrics": {"f1_score": 0.5, "recall": "0.4", "good": True},
                "tree_complexity": {"depth": 3},
            },
        ),
        (1, "pruned", {"selected_model": "b", "comparison": comparison}),
        (1, "tuned", {"metrics": {"recall": 1}}),
        (1, "tuned", '{"metrics": {"recall": 1}}, "end-of-document", null'),
    )
    assert sorted(run_records.artifact_metrics(spark, data_dir).collect()) == [
        (1, "baseline", "metrics", "f1_score", 0.5),
        (1, "baseline", "tree_complexity", "depth", 3.0),
        (1, "pruned", "metrics", "recall", 0.2),
    ]


def test_archived_tree_layout_and_graphviz(spark, small_dir, tmp_path):
    data_dir = write_with_reference_schema(
        small_dir,
        tmp_path,
        "tree_nodes",
        make_tree_rows(7, [(4, 0), [(1, 1), (0, 2)]], count()),
    )
    assert sorted(archive.tree_layout(spark, data_dir).drop("tree_id").collect()) == [
        ("root", 0, 0.75, 8, 0.375),
        ("rootL", 1, 0, 4, 0),
        ("rootR", 1, 1.5, 4, 0.75),
        ("rootRL", 2, 1, 2, 0.5),
        ("rootRR", 2, 2, 2, 1),
    ]
    lines = [
        row.line_text
        for row in sorted(archive.tree_graphviz(spark, data_dir).collect())
    ]
    assert (len(lines), lines[0][:9], lines[-1]) == (7, "digraph {", "}")
    assert lines[3] == (
        r'  rootR [label="call_day <= 0.500\ngini = 0.375\nrows = 4\nweights = [1.000, 3.000]\nclass = yes", '
        "fillcolor=lightblue]; root -> rootR [label=false];"
    )


def test_fitted_tree_export(spark, small_dir, tmp_path):
    age_labels = [(20, "no")] * 4 + [(31, "no")] + [(31, "yes")] * 3
    write_with_reference_schema(
        small_dir,
        tmp_path,
        "contacts",
        [
            make_contact(row_id, age=age, y=label)
            for row_id, (age, label) in enumerate(age_labels)
        ],
    )
    split_rows = [{"row_id": row_id, "side": "train", "fold": 0} for row_id in range(8)]
    data_dir = write_with_reference_schema(
        small_dir, tmp_path, "saved_split", split_rows
    )
    exported_df = trees.study_tree_export(spark, data_dir, str(tmp_path / "out")).where(
        "model_name = 'pruned'"
    )
    assert sorted(exported_df.drop("model_name").collect()) == [
        (
            0,
            None,
            0,
            0.5,
            8,
            "no",
            r"age <= 25.5\nentropy = 0.954\nsamples = 8\nvalue = [5, 3]\nclass = no",
        ),
        (
            1,
            0,
            1,
            0,
            4,
            "no",
            r"entropy = 0.0\nsamples = 4\nvalue = [4, 0]\nclass = no",
        ),
        (
            2,
            0,
            1,
            1,
            4,
            "yes",
            r"entropy = 0.811\nsamples = 4\nvalue = [1, 3]\nclass = yes",
        ),
    ]
    assert (tmp_path / "out/trees/baseline.dot").read_text().splitlines() == [
        'digraph tree { node [shape=box, style="filled, rounded"];',
        r'0 [label="age <= 25.5\ngini = 0.469\nsamples = 8\nvalue = [5, 3]\nclass = no", fillcolor="#f5cdb0"];',
        r'1 [label="gini = 0.0\nsamples = 4\nvalue = [4, 0]\nclass = no", fillcolor="#e58139"]; '
        '0 -> 1 [headlabel="True"];',
        r'2 [label="gini = 0.375\nsamples = 4\nvalue = [1, 3]\nclass = yes", fillcolor="#7bbeee"]; '
        '0 -> 2 [headlabel="False"];',
        "}",
    ]
