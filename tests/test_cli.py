import os

from marketlens.__main__ import main


def test_build_and_query_from_the_command_line(spark, data_dir, scratch, capsys):
    folder = f"{data_dir}/sf0.001"
    assert main(["build", folder, os.path.join(scratch, "warehouse")]) == 0
    assert "fact_orders" in capsys.readouterr().out
    assert main(["query", "monthly_revenue", folder, "--output", os.path.join(scratch, "monthly")]) == 0
    assert spark.read.parquet(os.path.join(scratch, "monthly")).count() > 0
    assert main(["query", "no_such_query", folder]) == 2


def test_sample_writes_eight_exports(data_dir, scratch):
    target = os.path.join(scratch, "sample")
    assert main(["sample", f"{data_dir}/sf0.001", target, "--orders", "5"]) == 0
    assert len([name for name in os.listdir(target) if name.endswith(".csv")]) == 8
