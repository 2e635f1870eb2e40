from ledgerline.session import ROWS_SETTING, TEXT_ROWS, limit_batches


def test_batches_for_python_are_limited_and_lower_settings_stay(spark):
    before = spark.conf.get(ROWS_SETTING)
    try:
        for rows, limited in ((10_000, TEXT_ROWS), (0, TEXT_ROWS), (200, 200)):
            spark.conf.set(ROWS_SETTING, str(rows))
            limit_batches(spark)
            assert int(spark.conf.get(ROWS_SETTING)) == limited
    finally:
        spark.conf.set(ROWS_SETTING, before)
