"""Generate dirty and empty copies of the sample tables. All data quality issues are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Columns that the sources always populate. They are excluded from value corruption so unique keys stay unique.
NON_NULL_COLUMNS = {
    "application_train": ("sk_id_curr", "target"),
    "bureau": ("sk_id_bureau", "sk_id_curr"),
    "bureau_balance": ("sk_id_bureau", "months_balance", "status"),
    "previous_application": ("sk_id_prev", "sk_id_curr"),
    "installments_payments": (
        "sk_id_prev",
        "sk_id_curr",
        "num_instalment_version",
        "num_instalment_number",
    ),
    "credit_card_balance": ("sk_id_prev", "sk_id_curr", "months_balance"),
    "pos_cash_balance": ("sk_id_prev", "sk_id_curr", "months_balance"),
    "accepted_loans": ("id",),
    "rejected_applications": (),
    "loan_snapshots": ("loan_id", "snapshot_date", "loaded_at"),
    "landing_files": ("file_id", "file_name", "business_date", "csv_text"),
    "loan_defaults": ("notice_id", "loan_id", "reported_at"),
    "currency_rates": ("credit_currency", "rate_to_base"),
}
TABLES_ALLOWING_DUPLICATES = (
    "installments_payments",
    "rejected_applications",
    "loan_snapshots",
)

EDGE_CASE_STRINGS = (
    "",
    " ",
    "XNA",
    " XNA ",
    "N/A",
    "null",
    "other",
    "all",
    'a,"b"\r\nc\\',
    "\r",
    "\t#x",
    "😀",
    "～",
    "é ",
    "Mar-2016\n",
    "mar-2016",
    " Mar-2016",
    "Jan-0000",
    "2016-02-30",
    " 2018-03-14",
    "2018-3-14",
    "2020-02-29",
    "٣٦ months",
    "36 months ",
    "١٢٣xx",
    "-0%",
    ".5%",
    "10%",
    "1 years",
    "11 years",
    "carpentry",
    "my_car",
)
EDGE_CASE_NUMBERS = (0, 0, -1, 0.5, 10, 15, 600, 680, 5_000, 40_000, 10**9)

EDGE_CASE_FILES = (
    "\n\r\n",
    " ",
    "State",
    '\n\nState,Amount Requested,State\r\n\r\nQA,+1e3,QB\r\n"N/A",".5",\n"",5.,"\n"',
    'Loan Title,Risk_Score,x,x\n"a ""b"",\r\nc",1d,,\nlone\rreturn, 7,1234567890123456789,-3\n,,,\n,\n\\,NaN,2,4\n',
)


def _corrupt_value(value: object, data_type: pa.DataType, rng: random.Random) -> object:
    random_draw = rng.random()
    if random_draw < 0.07:
        return None
    if random_draw < 0.15 and pa.types.is_string(data_type):
        return rng.choice(EDGE_CASE_STRINGS)
    if random_draw < 0.15 and (
        pa.types.is_floating(data_type) or pa.types.is_integer(data_type)
    ):
        return (float if pa.types.is_floating(data_type) else int)(
            rng.choice(EDGE_CASE_NUMBERS)
        )
    return value


def _generate_dirty_rows(
    table_name: str, table: pa.Table, rng: random.Random
) -> list[dict]:
    rows = table.to_pylist()
    if table_name == "loan_snapshots":
        rows = list(
            {
                tuple(row[key] for key in NON_NULL_COLUMNS[table_name]): row
                for row in rows
            }.values()
        )
    if table_name == "landing_files":
        rows += [
            {**rows[0], "file_id": 1000 + index, "csv_text": text}
            for index, text in enumerate(EDGE_CASE_FILES)
        ]
        rows += [
            {**rows[0], "file_id": -1, "csv_text": None},
            {**rows[0], "file_id": -2, "csv_text": ""},
        ]
    if "months_balance" in table.column_names:
        rows = [row for row in rows if rng.random() < 0.9]
    for row in rows:
        for field in table.schema:
            if field.name not in NON_NULL_COLUMNS[table_name]:
                row[field.name] = _corrupt_value(row[field.name], field.type, rng)
        if table_name == "bureau_balance" and rng.random() < 0.5:
            row["status"] = rng.choice(["1", "1", "2", "3", "5", "c", " 0", "", "10"])
        if (
            "sk_id_curr" in row
            and table_name != "application_train"
            and rng.random() < 1 / 3
        ):
            row["sk_id_curr"] = 100_000
    if table_name in TABLES_ALLOWING_DUPLICATES:
        rows += rng.sample(rows, len(rows) // 10) + [rows[7]] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def write_dirty_tables(tables_dir: str, output_dir: Path, seed: int = 1) -> str:
    """Inject nulls, edge-case values, gaps, duplicates and customer key skew, and write three files per table."""
    rng = random.Random(seed)
    for name in NON_NULL_COLUMNS:
        table = pq.read_table(f"{tables_dir}/{name}.parquet")
        rows = _generate_dirty_rows(name, table, rng)
        table_path = output_dir / f"{name}.parquet"
        table_path.mkdir()
        for part in range(3):
            pq.write_table(
                pa.Table.from_pylist(rows[part::3], table.schema),
                table_path / f"part-{part}.parquet",
            )
    return str(output_dir)


def write_empty_tables(tables_dir: str, output_dir: Path) -> str:
    """Write an empty copy of each table, preserving its schema."""
    for name in NON_NULL_COLUMNS:
        pq.write_table(
            pq.read_schema(f"{tables_dir}/{name}.parquet").empty_table(),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
