"""Small hand-built input frames with the declared schemas."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from ledgerlens.sources import schemas


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def d(text: str) -> date:
    return date.fromisoformat(text)


def money(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def frame(spark, schema, rows: list[dict]):
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def transactions(spark, rows: list[dict]):
    defaults = {"partner_id": "P1", "program_code": "PRG_A", "status": "SETTLED",
                "loaded_at": ts("2025-06-30 00:00:00"), "incentive_amount": money(100)}
    filled = []
    for i, r in enumerate(rows):
        row = {"transaction_id": f"TX{i:012d}", **defaults, **r}
        if isinstance(row.get("incentive_amount"), (int, float)):
            row["incentive_amount"] = money(row["incentive_amount"])
        filled.append(row)
    return frame(spark, schemas.TRANSACTIONS, filled)


def partners(spark, rows: list[dict]):
    defaults = {"partner_name": "Partner", "partner_tier": "Gold", "region": "EMEA", "country": "DE",
                "partner_type": "Reseller", "active_flag": 1, "updated_at": ts("2025-01-01 00:00:00")}
    return frame(spark, schemas.PARTNERS, [{**defaults, **r} for r in rows])


def programs(spark, rows: list[dict]):
    defaults = {"program_name": "Program", "program_type": "Volume", "start_date": d("2023-01-01"),
                "end_date": d("2026-12-31"), "budget_amount": money(1000)}
    out = []
    for r in rows:
        row = {**defaults, **r}
        row["budget_amount"] = money(row["budget_amount"])
        out.append(row)
    return frame(spark, schemas.PROGRAMS, out)


def source(spark, rows: list[dict]):
    defaults = {"partner_id": "P1", "program_code": "PRG_A", "status": "SETTLED", "load_date": d("2025-06-30")}
    out = []
    for r in rows:
        row = {**defaults, **r}
        row["incentive_amount"] = money(row.get("incentive_amount"))
        out.append(row)
    return frame(spark, schemas.EDL_TRANSACTIONS, out)


def target(spark, rows: list[dict]):
    defaults = {"partner_id": "P1", "program_code": "PRG_A", "status": "SETTLED", "report_date": d("2025-06-30")}
    out = []
    for r in rows:
        row = {**defaults, **r}
        row["incentive_amount"] = money(row.get("incentive_amount"))
        out.append(row)
    return frame(spark, schemas.REPORTING_TRANSACTIONS, out)


def cases(spark, rows: list[dict]):
    defaults = {"customer_id": "CU1", "case_type": "Billing", "assigned_team": "Team A",
                "created_date": ts("2025-06-01 08:00:00"), "status": "Resolved"}
    return frame(spark, schemas.CASES, [{"case_id": f"CS{i:012d}", **defaults, **r} for i, r in enumerate(rows)])


def load_log(spark, rows: list[dict]):
    defaults = {"source_system": "INCENTIVES", "record_count": 10, "status": "SUCCESS"}
    return frame(spark, schemas.EDL_LOAD_LOG, [{"load_id": i, **defaults, **r} for i, r in enumerate(rows)])
