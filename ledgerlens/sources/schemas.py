"""Declared schemas of the tables the operators read and write.

Keys are intended but never enforced: every column is nullable and keys may repeat.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING, INT, BIGINT, DATE, TS = StringType(), IntegerType(), LongType(), DateType(), TimestampNTZType()
MONEY, MONEY_TOTAL = DecimalType(18, 2), DecimalType(28, 2)


def _schema(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


TRANSACTIONS = _schema(
    ("transaction_id", STRING), ("partner_id", STRING), ("program_code", STRING),
    ("transaction_date", TS), ("settlement_date", TS), ("incentive_amount", MONEY),
    ("status", STRING), ("loaded_at", TS),
)

PARTNERS = _schema(
    ("partner_id", STRING), ("partner_name", STRING), ("partner_tier", STRING), ("region", STRING),
    ("country", STRING), ("partner_type", STRING), ("active_flag", INT),
    ("eligibility_start_date", DATE), ("eligibility_end_date", DATE), ("updated_at", TS),
)

PROGRAMS = _schema(
    ("program_code", STRING), ("program_name", STRING), ("program_type", STRING),
    ("start_date", DATE), ("end_date", DATE), ("budget_amount", MONEY),
)

EDL_LOAD_LOG = _schema(
    ("load_id", BIGINT), ("source_system", STRING), ("load_timestamp", TS),
    ("expected_load_time", TS), ("record_count", BIGINT), ("status", STRING),
)

EDL_TRANSACTIONS = _schema(
    ("transaction_id", STRING), ("partner_id", STRING), ("program_code", STRING),
    ("incentive_amount", MONEY), ("status", STRING), ("load_date", DATE),
)

REPORTING_TRANSACTIONS = _schema(
    ("transaction_id", STRING), ("partner_id", STRING), ("program_code", STRING),
    ("incentive_amount", MONEY), ("status", STRING), ("report_date", DATE),
)

CASES = _schema(
    ("case_id", STRING), ("customer_id", STRING), ("case_type", STRING), ("priority", STRING),
    ("assigned_team", STRING), ("created_date", TS), ("resolution_hours", INT), ("status", STRING),
)

#: Payments as the reporting system received them.
REPORTING_ARRIVALS = _schema(
    ("transaction_id", STRING), ("partner_id", STRING), ("program_code", STRING), ("transaction_date", TS),
    ("incentive_amount", MONEY), ("status", STRING), ("loaded_at", TS),
)

RECON_AUDIT_LOG = _schema(
    ("run_date", DATE), ("program_code", STRING), ("source_count", BIGINT), ("target_count", BIGINT),
    ("count_variance", BIGINT), ("source_total", MONEY_TOTAL), ("target_total", MONEY_TOTAL),
    ("amount_variance", MONEY_TOTAL), ("reconciliation_status", STRING),
)

TABLE_SCHEMAS: dict[str, StructType] = {
    "transactions": TRANSACTIONS,
    "partners": PARTNERS,
    "programs": PROGRAMS,
    "edl_load_log": EDL_LOAD_LOG,
    "edl_transactions": EDL_TRANSACTIONS,
    "reporting_transactions": REPORTING_TRANSACTIONS,
    "cases": CASES,
    "manual_payments": TRANSACTIONS,
    "reporting_arrivals": REPORTING_ARRIVALS,
}
