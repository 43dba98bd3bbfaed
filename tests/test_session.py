"""Session helpers: shuffle sizing, shared work folders, shipping the package."""

from __future__ import annotations

from threadpulse import session


def test_shuffle_partitions_scale_with_input():
    assert session.shuffle_partitions_for(10 * 1024 ** 2) == 200
    assert session.shuffle_partitions_for(100 * 1024 ** 4) == 819_200


def test_work_dirs_are_fresh_under_the_checkpoint_root(spark):
    root = session.checkpoint_root(spark)
    first, second = session.work_dir(spark, "job"), session.work_dir(spark, "job")
    assert first.startswith(root) and second.startswith(root) and first != second


def test_package_imports_on_workers(spark):
    session.ship_package(spark)

    def probe(_):
        import threadpulse

        return [threadpulse.__version__]

    assert set(spark.sparkContext.parallelize(range(4), 4).mapPartitions(probe).collect()) == {"0.1.0"}
