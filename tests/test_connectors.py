import json

from ledgerline.schemas import SALES_PER_CATEGORY_TABLE, SALES_PER_MONTH_TABLE, TRANSACTIONS_TABLE
from ledgerline.sinks import jdbc, search_index
from ledgerline.sources.topic import kafka_options


def test_create_table_statement_has_the_key():
    sql = jdbc.create_table_sql(SALES_PER_MONTH_TABLE)
    assert sql.startswith('CREATE TABLE IF NOT EXISTS "sales_per_month"')
    assert '"year" INTEGER' in sql and 'PRIMARY KEY ("year", "month")' in sql


def test_upsert_statement_replaces_other_columns():
    sql = jdbc.upsert_sql(TRANSACTIONS_TABLE, "transactions_staging_1")
    assert 'ON CONFLICT ("transaction_id") DO UPDATE SET "product_id" = EXCLUDED."product_id"' in sql
    assert '"transaction_id" = EXCLUDED' not in sql
    assert sql.count("EXCLUDED.") == 11


def test_category_upsert_can_conflict_on_category_alone():
    create = jdbc.create_table_sql(SALES_PER_CATEGORY_TABLE, unique=["category"])
    assert 'UNIQUE ("category")' in create
    sql = jdbc.upsert_sql(SALES_PER_CATEGORY_TABLE, "s", conflict=["category"])
    assert 'ON CONFLICT ("category")' in sql and '"transaction_date" = EXCLUDED."transaction_date"' in sql


def test_staging_names_are_stable_per_commit():
    assert jdbc.staging_name(TRANSACTIONS_TABLE, "q-1") == jdbc.staging_name(TRANSACTIONS_TABLE, "q-1")
    assert jdbc.staging_name(TRANSACTIONS_TABLE, "q-1") != jdbc.staging_name(TRANSACTIONS_TABLE, "q-2")


def test_kafka_reader_starts_from_earliest():
    options = kafka_options("broker:9092", "product_transactions")
    assert options["startingOffsets"] == "earliest" and options["subscribe"] == "product_transactions"


def test_bulk_files_are_bulk_bodies(spark, scratch):
    docs = spark.createDataFrame([("transactions", "a", '{"x": 1}')], "_index string, _id string, source string")
    search_index.write_bulk_files(docs, f"{scratch}/bulk")
    lines = [r.value for r in spark.read.text(f"{scratch}/bulk").collect()]
    assert json.loads(lines[0]) == {"index": {"_index": "transactions", "_id": "a"}}
    assert json.loads(lines[1]) == {"x": 1}


def test_http_transport_posts_ndjson_to_bulk(monkeypatch):
    seen = {}

    class Response:
        def __enter__(self):
            return self

        def __exit__(self, *exc):
            return False

        def read(self):
            return json.dumps({"errors": False, "items": [{"index": {"_id": "a", "status": 201}}]}).encode()

    def fake_urlopen(request, timeout):
        seen["url"], seen["method"], seen["body"] = request.full_url, request.get_method(), request.data
        seen["type"] = request.get_header("Content-type")
        return Response()

    monkeypatch.setattr(search_index.urllib.request, "urlopen", fake_urlopen)
    transport = search_index.HttpTransport("http://search.example:9200/")
    body = search_index.bulk_body([("transactions", "a", '{"x": 1}')])
    results = search_index.send_with_retries(transport, [("transactions", "a", '{"x": 1}')], sleep=lambda s: None)
    assert results == [(201, None, 1)]
    assert seen["url"] == "http://search.example:9200/_bulk" and seen["method"] == "POST"
    assert seen["type"] == "application/x-ndjson" and seen["body"] == body
