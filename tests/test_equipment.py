from tessera.plans import equipment
from tests.compare import assert_same_rows


def test_equipment_reports_match_sql(spark, base, duck, tmp_path):
    assert_same_rows(equipment.equipment_daily_report(spark, base), duck, equipment.EQUIPMENT_DAILY_REPORT_SQL)
    target = str(tmp_path / "sorted")
    placed = equipment.readings_secondary_sort(spark, base, target)
    assert_same_rows(placed, duck, equipment.READINGS_SECONDARY_SORT_SQL)
    assert spark.read.parquet(f"{target}/first").count() == placed.select("equipment_id").distinct().count()
