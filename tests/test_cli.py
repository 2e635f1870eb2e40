import subprocess
import sys
from pathlib import Path

ROOT = Path(__file__).resolve().parents[1]


def test_command_line_writes_a_job_result(spark, data_root, scratch):
    out = f"{scratch}/monthly"
    subprocess.run(
        [sys.executable, "-m", "ledgerline", "sales_per_month", f"{data_root}/sf0.001", "--output", out,
         "--master", "local[2]"],
        cwd=ROOT, check=True, capture_output=True, timeout=600,
    )
    rows = spark.read.parquet(out).collect()
    assert rows and {r.month for r in rows} <= set(range(1, 13))
