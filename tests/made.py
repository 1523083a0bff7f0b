"""Small made-up tables with the columns of the warehouse."""

import datetime as dt
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq


def _value(value, kind):
    if value is None:
        return None
    if pa.types.is_date(kind):
        return dt.date.fromisoformat(value)
    return Decimal(str(value)) if pa.types.is_decimal(kind) else value


def write_tables(folder: Path, like: str, **tables: list[dict]) -> str:
    """Write ``tables`` to ``folder`` with the columns of those in ``like``; columns that a row leaves out are null.

    Tables without rows here are empty, but for the code dictionary, which is copied.
    """
    folder.mkdir()
    for path in Path(like).glob("*.parquet"):
        whole = pq.read_table(path) if path.stem == "code_dict" else pq.read_schema(path).empty_table()
        if path.stem in tables:
            rows = [{c.name: _value(row.get(c.name), c.type) for c in whole.schema} for row in tables[path.stem]]
            whole = pa.Table.from_pylist(rows, schema=whole.schema)
        pq.write_table(whole, folder / path.name)
    return str(folder)


def trade(serial, code, day, shares=0, amount=0, **more):
    """A successful confirmation of one account, with a source code such as 022 (purchase) or 024 (redemption)."""
    return {"trd_st_trx_serialno": serial, "cserialno": str(serial), "business_code": code, "dk_system_of_sdata": "TA1",
            "ta_cfm_date": day, "confirm_shares": shares, "confirm_balance": amount, "dk_saletran_status": "0000",
            "sk_account": 1, "sk_tradeacco_reg": 1, "sk_product": 1, "agencyno": "A01", "total_fare": 0, "back_fare": 0} | more


def rows(df, *columns):
    """Rows as a set of tuples, with decimals as floats and dates as text."""
    plain = lambda v: float(v) if isinstance(v, Decimal) else str(v) if isinstance(v, dt.date) else v
    found = [tuple(plain(v) for v in r) for r in df.select(*columns or df.columns).collect()]
    assert len(set(found)) == len(found)
    return set(found)
