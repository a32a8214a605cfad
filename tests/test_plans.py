"""Physical plans: broadcasts where sizes are measured, no cartesian products, no Python in hot paths."""

from __future__ import annotations

from sparkfit.operators.joins import HotKeys, join_per_key
from sparkfit.plans import fits, keys, samples

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_flagship_fit_broadcasts_models_and_runs_no_python(spark, data_root, capsys):
    text = plan_text(fits.ransac_fit_patch(spark, f"{data_root}/sf0.001"), capsys)
    assert "BroadcastHashJoin" in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert not any(node in text for node in PYTHON_NODES)


def test_latest_versions_prune_columns_before_the_shuffle(spark, data_root, capsys):
    text = plan_text(samples.within_radius(spark, f"{data_root}/sf0.001"), capsys)
    scan = [line for line in text.splitlines() if line.strip().startswith("ReadSchema") and "sample_id" in line]
    assert scan and "meta" not in scan[0] and "sensor" not in scan[0]
    assert "partial_max_by" in text


def test_key_expansion_shuffles_slices_not_copies(spark, data_root, capsys):
    df = keys.expand_keys(spark.read.parquet(f"{data_root}/sf0.001/random_keys.parquet"))
    text = plan_text(df, capsys)
    assert "RoundRobinPartitioning(100)" in text
    exchange_at = text.index("RoundRobinPartitioning(100)")
    generates = [i for i in range(len(text)) if text.startswith("Generate", i)]
    assert any(i < exchange_at for i in generates) and not any(node in text for node in PYTHON_NODES)


def test_only_hot_keys_are_salted_when_the_small_side_is_large(spark, capsys):
    # Made-up skew: key 0 holds 90 % of the rows.
    big = spark.range(1000).selectExpr("CASE WHEN id < 900 THEN 0 ELSE id % 3 END AS g", "id")
    small = spark.range(3).selectExpr("id AS g", "id * 10 AS v")
    hot = HotKeys(spark.createDataFrame([(0, 8)], "g long, _salts int"), 1)
    joined = join_per_key(big, small, ["g"], small_rows=10, hot=hot, salt_by=big["id"], broadcast_rows=5)
    text = plan_text(joined, capsys)
    join_lines = [line for line in text.splitlines() if line.strip().startswith("Left keys") and "_salt" in line]
    assert join_lines, "the join keys carry the salt"
    assert sorted(joined.collect()) == sorted(big.join(small, "g").select("g", "id", "v").collect())


def test_configs_are_read_by_strict_rules(spark):
    from sparkfit.plans import steps

    # Configs written for this test, most of them broken on purpose.
    documents = {
        '{"steps_to_run": ["fit"]}': None,
        '{"steps_to_run": ["fit", null]}': "no_steps",
        '{"steps_to_run": "fit"}': "no_steps",
        '{"steps_to_run": ["fit"]} more': "bad_json",
        '{"steps_to_run": ["fit"]}, 1': "bad_json",
        "{'steps_to_run': ['fit']}": "bad_json",
        '{"steps_to_run": ["fly"]}': "unknown_step",
    }
    configs = spark.createDataFrame(list(enumerate(documents)), "config_id long, config_json string")
    registry = spark.createDataFrame([("fit", 1, True)], "step_name string, position int, writes_output boolean")
    verdicts = steps.config_verdicts(configs, registry).orderBy("config_id").collect()
    assert [row.reason for row in verdicts] == list(documents.values())
