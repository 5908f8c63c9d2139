"""Extract files of every format read back as feeds. The file contents are made up for the tests."""

from __future__ import annotations

import json
from contrail.plans.state import LandedExtracts
from contrail.sources.tables import read_feed

DAY = "extract_date=2025-03-01"


def _land(root, code, name, text):
    folder = root / code / DAY
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text(text, newline="")


def test_files_keep_what_was_sent(spark, tmp_path):
    lineage = ",customer,2025-03-01 01:45:00,B1,F1"
    _land(tmp_path, "crm", "PROD_CRM_CUSTOMERS_20250301_AAAAAA0000.csv",
          "CustomerID,FirstName,LastName,Email,Phone,DOB,LoyaltyTier,UpdatedAt,source_system,ingestion_timestamp,batch_id,file_name\n"
          '1," Ann ","Ex""am,ple",ann@mail.example,"",03/04/1990,Gold,2025-03-01T00:00:00.000001Z' + lineage + "\n"
          '2,"Two\r\nlines",,two@mail.example,,,gold,2025-03-01 00:00:00' + lineage + "\n")
    # Another producer version: other order, one more column.
    _land(tmp_path, "crm", "PROD_CRM_CUSTOMERS_20250301_BBBBBB0000.csv",
          "Email,CustomerID,LoyaltyTier,Segment\nann@mail.example,3,gold,x\n")
    _land(tmp_path, "crm", "PROD_CRM_CUSTOMERS_20250301_CCCCCC0000.csv", "")
    rows = {r.customer_id: r for r in LandedExtracts(spark, str(tmp_path)).raw("customers").collect()}
    assert (rows[1].first_name, rows[1].last_name, rows[1].phone, rows[1].date_of_birth) == (" Ann ", 'Ex"am,ple', "", "03/04/1990")
    assert rows[1].updated_at.microsecond == 1
    assert (rows[2].first_name, rows[2].last_name, rows[2].phone) == ("Two\r\nlines", None, None)
    assert (rows[3].email, rows[3].first_name, rows[3].loyalty_tier) == ("ann@mail.example", None, "gold")


def test_envelopes_are_read_one_at_a_time(spark, tmp_path):
    spark.sql("SELECT 'F1' AS file_name, array(named_struct('paymentId', 1)) AS transactions").write.parquet(f"{tmp_path}/payment_envelopes.parquet")
    plan = read_feed(spark, str(tmp_path), "payments")._jdf.queryExecution().executedPlan().toString()
    assert "Batched: false" in plan
