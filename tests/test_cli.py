import glob

from shelfwise.__main__ import available_jobs, main
from shelfwise.plans.session import CLUSTER_SETTINGS, apply_cluster_settings


def test_every_job_is_runnable_from_the_command_line():
    names = set(available_jobs())
    assert {"annual_profit", "gold_refresh", "inventory_stream", "supplier_fill_rate"} <= names
    assert not any(n.startswith("_") for n in names)


def test_runner_writes_the_result(spark, data_dir, tmp_path):
    out = tmp_path / "annual_profit"
    main(["annual_profit", f"{data_dir}/sf0.001", "--output", str(out)])
    assert glob.glob(f"{out}/*.parquet")
    assert spark.read.parquet(str(out)).count() == 3


def test_cluster_settings_fill_only_what_is_unset(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    apply_cluster_settings(spark)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before  # given when the session was built
    assert spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") in ("256m", str(256 * 1024 * 1024))
    for key in CLUSTER_SETTINGS:
        if key not in ("spark.sql.shuffle.partitions",):
            spark.conf.unset(key)
