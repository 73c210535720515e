import os
from types import SimpleNamespace

import pytest

from scoreloom.session import checkpoint_dir, new_output_dir


@pytest.mark.parametrize("warehouse", [None, "file:" + os.path.abspath("spark-warehouse"),
                                       "file://" + os.path.abspath("spark-warehouse") + "/"])
def test_cluster_without_a_warehouse_writes_beside_its_checkpoints(spark, warehouse):
    shared = checkpoint_dir(spark)
    cluster = SimpleNamespace(conf={"spark.sql.warehouse.dir": warehouse},
                              sparkContext=SimpleNamespace(master="spark://host:7077", _jsc=spark.sparkContext._jsc))
    path = new_output_dir(cluster, "some_job")
    assert path.startswith(f"{shared}/")
    spark.range(3).write.parquet(path)
    assert spark.read.parquet(path).count() == 3


def test_named_warehouse_is_used(spark):
    assert new_output_dir(spark, "some_job").startswith(spark.conf.get("spark.sql.warehouse.dir"))
