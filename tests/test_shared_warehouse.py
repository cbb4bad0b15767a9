"""Jobs of several applications that share a warehouse don't disturb each other."""

import os
import subprocess
import sys

SCRIPT = """
import sys
from starmart.plans import jobs
from starmart.session import get_session
spark = get_session("local[2]", shuffle_partitions=4, extra={"spark.sql.warehouse.dir": sys.argv[2]})
for name in ("build_mart", "monthly_revenue_by_hotel", "quality_report", "build_fact_bookings", "fb_attach_rate", "fact_bookings_merge"):
    rows = getattr(jobs, name)(spark, sys.argv[1])
    rows = rows.drop("created_at", "updated_at").collect()
    print("RESULT", name, len(rows), hash(tuple(sorted(map(str, rows)))))
"""


def test_two_applications_get_the_same_results(data_root, scratch_dir):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = os.environ | {"PYTHONPATH": root, "PYTHONHASHSEED": "0"}
    command = [sys.executable, "-c", SCRIPT, os.path.join(data_root, "sf0.001"), os.path.join(scratch_dir, "warehouse")]
    runs = [subprocess.Popen(command, env=env, stdout=subprocess.PIPE, stderr=subprocess.DEVNULL, text=True) for _ in range(2)]
    results = [[x for x in run.communicate(timeout=600)[0].splitlines() if x.startswith("RESULT")] for run in runs]
    assert len(results[0]) == 6
    assert results[0] == results[1]
