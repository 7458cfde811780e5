"""Erasing leads from all tables; all rows are made up for the tests."""

from datetime import datetime

from leadflow.operators import erasure as E
from leadflow.plans import table_jobs
from leadflow.schemas import TABLES
from leadflow.sources.store import TableStore

NOON = datetime(2026, 5, 4, 12)


def _rows(spark, table, *rows):
    names = TABLES[table].fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], TABLES[table])


def test_rows_are_erased_by_the_lead_they_name(spark, tmp_path):
    leads = _rows(spark, "crm_leads", {"id": 5, "deal_stage": " Disqualified\t", "exported_at": NOON},
                  {"id": 5, "deal_stage": "new", "exported_at": datetime(2026, 1, 1)}, {"id": 6, "deal_stage": "new", "exported_at": NOON},
                  {"id": 7, "deal_stage": "disqualified", "exported_at": datetime(2026, 1, 1)},
                  {"id": 7, "deal_stage": "won", "exported_at": NOON})
    thread = '{"messages": [], "_crm_enrichment": {"lead_id": %s}}'
    tables = {
        "crm_leads": leads,
        "call_transcripts": _rows(spark, "call_transcripts", *[{"file_name": n} for n in ("lead_005_a.txt", "lead_6.txt", "a.txt")]),
        "email_threads": _rows(spark, "email_threads", {"file_name": "lead_6.json", "raw_json": thread % 5},
                               {"file_name": "lead_5.json", "raw_json": thread % 6}, {"file_name": "lead_5.json", "raw_json": thread % 0},
                               {"file_name": "lead_5.json", "raw_json": "{"}, {"file_name": "x", "raw_json": None}),
        "model_replies": _rows(spark, "model_replies", {"reply_id": 1, "lead_id": "5"}, {"reply_id": 1, "lead_id": "5"}, {"reply_id": 2}),
        "score_writes": _rows(spark, "score_writes", {"write_seq": 1, "lead_id": "6"}, {"write_seq": 2, "lead_id": ""}),
        "webhook_events": _rows(spark, "webhook_events", *[{"request_id": str(i), "body": b} for i, b in enumerate((
            '{"data": {"lead_id": "5"}}', '{"data": {"lead_id": 5}}', '{"data": {"lead_id": 5.5}}', '{"data": {"lead_id": "6"}}',
            '{"data": {"lead_id": "5"}} x', '{"data": 5}', None, '[{"lead_id": "5"}]'))]),
    }
    for name, rows in tables.items():
        rows.write.parquet(str(tmp_path / "in" / f"{name}.parquet"))
    store = TableStore(spark, str(tmp_path / "tables"))
    report = {r.table_name: tuple(r)[1:] for r in table_jobs.erase_leads(spark, str(tmp_path / "in"), store).collect()}
    assert report == {"crm_leads": (5, 2, 0), "call_transcripts": (3, 1, 1), "email_threads": (5, 3, 1),
                      "model_replies": (3, 2, 1), "score_writes": (2, 0, 1), "webhook_events": (8, 2, 5)}
    assert {r.file_name for r in store.read("email_threads").collect()} == {"lead_5.json", "x"}
    assert [r.reply_id for r in store.read("unknown_model_replies").collect()] == [2]
    requested = spark.createDataFrame([("5",), ("5",)], "lead_id string")
    for name in E.ERASABLE_TABLES:
        left = store.read(name)
        assert left.schema.fieldNames() == TABLES[name].fieldNames()
        assert E.mark_rows(left, name, requested).where("fate = 'erased'").count() == 0
    assert E.disqualified_leads(store.read("crm_leads")).count() == 0
