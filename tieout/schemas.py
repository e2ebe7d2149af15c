"""Schemas for the two feeds and the published reports, as ordered ``{name: Spark type}`` mappings."""

from __future__ import annotations

from collections.abc import Mapping

Schema = Mapping[str, str]

NETWORK = "network"
LEDGER = "ledger"
SIDES = (NETWORK, LEDGER)

SOURCE_MONEY = "decimal(18,4)"
SOURCE_MONEY_SUM = "decimal(28,4)"
MONEY = "decimal(18,2)"

# The columns of the network's settlement file, in file order.
NETWORK_SOURCE = {
    "bin": "bigint",
    "lastfour": "string",
    "program": "string",
    "transactiontype": "string",
    "amount": SOURCE_MONEY,
    "impact": "string",
    "swdatetime": "string",
    "mid": "string",
    "terminalid": "string",
    "stan": "string",
    "exceptioncode": "string",
    "rejectcode": "string",
    "fee": SOURCE_MONEY,
    "feeimpact": "string",
    "locdatetime": "string",
    "cardbank": "string",
    "networkterminalnumber": "string",
    "sequencenumber": "string",
    "validation": "string",
    "posentrymode": "string",
    "acquirercurrencycode": "string",
    "acquirercurrencyamount": "string",
    "conversionrate": "string",
    "issuernetworkid": "string",
    "acquirernetworkid": "string",
    "castreet": "string",
    "cacity": "string",
    "castate": "string",
    "cacountry": "string",
    "caname": "string",
}

# The columns of the ledger extract, in file order.
LEDGER_SOURCE = {
    "bank": "string",
    "settlementdate": "string",
    "pin_network": "string",
    "batchnumber": "bigint",
    "program": "string",
    "bin_description": "string",
    "tranlog_id": "string",
    "tranlogdate": "string",
    "last_four": "string",
    "merchant": "string",
    "reversal": "string",
    "reversalid": "string",
    "networkreferenceid": "string",
    "retrievalreferencenumber": "string",
    "stan": "string",
    "localtransactiondate": "string",
    "purchases": SOURCE_MONEY,
    "refunds": SOURCE_MONEY,
    "pin_debi_assoc_fees": "string",
    "total": SOURCE_MONEY,
    "interchange": "string",
}

SOURCE = {NETWORK: NETWORK_SOURCE, LEDGER: LEDGER_SOURCE}

# Loaded feed schema: the source columns, the file's date, and ``row_id`` (file order within that date).
# ``row_id`` must be unique per date for reconciliation, and across the whole feed for multi-day analyses.
FEED = {
    side: {"row_id": "bigint", "business_date": "date", **SOURCE[side]}
    for side in SIDES
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def _rename_fields(schema: Schema, **new_names: str) -> dict[str, str]:
    return {new_names.get(name, name): data_type for name, data_type in schema.items()}


DRAWDOWN_REPORT = {
    "business_date": "date",
    "program": "string",
    "network_total": MONEY,
    "ledger_total": MONEY,
    "net": MONEY,
}

NETWORK_ONLY_REPORT = {
    "business_date": "date",
    "row_id": "bigint",
    "reason": "string",
    **NETWORK_SOURCE,
    "network_total": MONEY,
}

OVERPOSTS_REPORT = {
    "business_date": "date",
    "row_id": "bigint",
    "reason": "string",
    **_rename_fields({**LEDGER_SOURCE, "total": MONEY}, total="ledger_total"),
    "base_amount": SOURCE_MONEY,
}

FEES_REPORT = {
    "business_date": "date",
    "network_row_id": "bigint",
    "ledger_row_id": "bigint",
    **_rename_fields(NETWORK_SOURCE, program="network_program", stan="network_stan"),
    "network_total": MONEY,
    **_rename_fields(
        {**LEDGER_SOURCE, "total": MONEY},
        program="ledger_program",
        stan="ledger_stan",
        total="ledger_total",
    ),
}

REPORTS = {
    "drawdown": DRAWDOWN_REPORT,
    "network_only": NETWORK_ONLY_REPORT,
    "overposts": OVERPOSTS_REPORT,
    "fees": FEES_REPORT,
}

CONTROLS = {
    "business_date": "date",
    "drawdown_rows": "bigint",
    "network_only_rows": "bigint",
    "overpost_rows": "bigint",
    "fee_rows": "bigint",
    "drawdown_net": MONEY,
    "network_only_total": MONEY,
    "overpost_total": MONEY,
    "fee_total": MONEY,
    "total_difference": MONEY,
    "difference_check": MONEY,
}
