"""Update-line jobs against their reference SQL, on the small and the odd tables."""

from datetime import datetime, timedelta

import pytest

from linkloom.plans import updates
from linkloom.plans import updates_sql as sql
from linkloom.session import new_work_dir
from tests.compare import assert_same_rows, duckdb_rows, spark_rows

CASES = [
    (updates.vertex_dedup, sql.VERTEX_DEDUP_SQL),
    (updates.batch_recipe_updates, sql.BATCH_RECIPE_UPDATES_SQL),
    (updates.top_updated_recipes, sql.TOP_UPDATED_RECIPES_SQL),
    (updates.stream_new_recipes, sql.STREAM_NEW_RECIPES_SQL),
    (updates.duplicate_delivery_report, sql.DUPLICATE_DELIVERY_REPORT_SQL),
    (updates.update_field_coverage, sql.UPDATE_FIELD_COVERAGE_SQL),
    (updates.recipe_change_history, sql.RECIPE_CHANGE_HISTORY_SQL),
    (updates.late_file_report, sql.LATE_FILE_REPORT_SQL),
    (updates.recipe_history, sql.RECIPE_HISTORY_SQL),
    (updates.store_compaction, sql.BATCH_RECIPE_UPDATES_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf_small", "odd"])
@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_update_job_matches_reference(spark, request, folder_name, job, reference):
    folder = request.getfixturevalue(folder_name)
    assert_same_rows(spark_rows(job(spark, folder)), duckdb_rows(folder, reference))


def test_rejected_lines(spark, odd):
    lines = updates.update_lines(spark, odd)
    assert_same_rows(spark_rows(updates.rejected_updates(lines)), duckdb_rows(odd, sql.REJECTED_LINES_SQL))


@pytest.mark.parametrize("n", [0, 1, 2, 37, 64])
def test_late_files_after_an_early_one_with_the_greatest_name(spark, n):
    # Made-up files: the last by name arrives first, others in pairs at equal times and partly out of order.
    arrivals = [(f"upd-{i:03d}.json", 1 + (i * 7 % 11 + i) // 2) for i in range(n)]
    if n:
        arrivals[-1] = (arrivals[-1][0], 0)
    rows = [(name, 1, datetime(2026, 1, 1) + timedelta(minutes=t), "{}") for name, t in arrivals]
    folder = new_work_dir(spark, "late-files")
    schema = "file_name string, line_no bigint, arrival_ts timestamp, body string"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/update_lines.parquet")
    counts = {a: sum(other > a and u < t for other, u in arrivals) for a, t in arrivals}
    found = {r.file_name: r.overtaken_by for r in updates.late_file_report(spark, folder).collect()}
    assert found == {name: k for name, k in counts.items() if k}


def test_monthly_updates_are_parsed_once(spark, sf_small, monkeypatch):
    parsed = []

    def apply(network, lines):
        parsed.append("reason" in lines.columns)
        return apply_update_batch(network, lines)

    apply_update_batch = updates.apply_update_batch
    monkeypatch.setattr(updates, "apply_update_batch", apply)
    updates.recipe_history(spark, sf_small)
    assert parsed and all(parsed)
