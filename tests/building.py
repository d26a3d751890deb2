"""Build small input tables from CSV text. All rows that the tests build are synthetic."""

import csv
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starmart.schemas import INPUT_TABLES, SOURCE_COLUMNS
from starmart.sources.extracts import Sources

_TYPES = {
    "string": (pa.string(), str),
    "smallint": (pa.int16(), int),
    "int": (pa.int32(), int),
    "bigint": (pa.int64(), int),
    "double": (pa.float64(), float),
    "decimal(10,2)": (pa.decimal128(10, 2), Decimal),
    "date": (pa.date32(), date.fromisoformat),
    "timestamp_ntz": (pa.timestamp("us"), datetime.fromisoformat),
}

# Sample extracts for the first day, with fields in source column order.
FIRST_DAY = {
    "orders": """
        o1,c1,delivered,2017-01-05 10:00:00,2017-01-15 23:00:00,2017-01-15 00:00:00
        o2,c2,delivered,2017-01-20 10:00:00,2017-02-02 08:00:00,2017-01-30 00:00:00
        o3,c3,delivered,2017-02-01 10:00:00,2017-02-17 08:00:00,2017-02-10 00:00:00
        o4,c1,delivered,2017-02-10 10:00:00,2017-02-28 08:00:00,2017-02-20 00:00:00
        o5,c2,canceled,2017-02-11 10:00:00,,2017-02-25 00:00:00
        o6,c9,delivered,2017-02-12 10:00:00,2017-02-20 08:00:00,2017-02-25 00:00:00
        o7,c1,unavailable,2017-02-13 10:00:00,,2017-02-25 00:00:00
        o8,c2,,2017-02-14 10:00:00,,2017-02-25 00:00:00
        o9,c2,shipped,2017-02-15 10:00:00,,2017-02-25 00:00:00
    """,
    "order_items": """
        o1,1,p1,s1,100.00,10.00
        o1,2,p2,s1,50.00,5.00
        o2,1,p1,s1,80.00,8.00
        o3,1,p3,s1,30.00,
        o4,1,p2,s1,20.00,2.00
        o5,1,p1,s1,60.00,6.00
        o6,1,p1,s1,70.00,7.00
        o8,1,p1,s1,40.00,4.00
        o9,1,p2,s1,10.00,1.00
    """,
    "payments": """
        o1,credit_card,3,145.00
        o1,voucher,1,20.00
        o2,boleto,1,88.00
        o4,,1,22.00
        o5,credit_card,2,66.00
    """,
    "reviews": "o1,4 \n o1,5 \n o2,2 \n o2,3 \n o4,1 \n o5,1",
    "customers": """
        c1,01001,sao paulo,SP
        c1,01001,sao paulo,SP
        c2,20000,rio de janeiro,RJ
        c3,99999,,SP
    """,
    "products": """
        p1,brinquedos,500,20,10,15
        p2,pc_gamer,1000,30,20,25
        p3,,,,,
    """,
    "sellers": "s1,13023,campinas,SP",
    "geolocation": "01001,-23.5,-46.5 \n 01001,-23.6,-46.7 \n 20000,-22.9,-43.2",
    "categories": "brinquedos,toys",
}
SECOND_DAY = {
    "customers": "c1,01001,sao paulo,SP \n c2,20000,niteroi,RJ \n c4,30000,belo horizonte,MG",
    "products": "p1,brinquedos,500,20,11,15 \n p2,pc_gamer,1100,30,20,25 \n p2,pc_gamer,1000,30,20,25",
}


def split_lines(text):
    return [line.strip() for line in text.strip().splitlines()]


def to_csv_lines(df):
    """Collect the rows as comma-separated lines, with nulls as empty strings."""
    return [
        ",".join("" if value is None else str(value) for value in row)
        for row in df.collect()
    ]


def to_sorted_csv_lines(df, *columns):
    return sorted(to_csv_lines(df.select(*columns) if columns else df))


class DataFolder:
    """A test input directory where each extract adds one Parquet file per table."""

    def __init__(self, spark, path):
        self.spark = spark
        self.path = str(path)
        self._files = 0
        self._rows = 0
        for table in INPUT_TABLES:
            self.add_rows(table, [])

    def table_path(self, table):
        return f"{self.path}/{table}.parquet"

    def add_rows(self, table, rows):
        schema = pa.schema(
            {
                name: _TYPES[data_type][0]
                for name, data_type in INPUT_TABLES[table].items()
            }
        )
        table_dir = Path(self.table_path(table))
        table_dir.mkdir(parents=True, exist_ok=True)
        self._files += 1
        pq.write_table(
            pa.Table.from_pylist(rows, schema),
            table_dir / f"part-{self._files:04d}.parquet",
        )

    def deliver(self, day, **csv_by_source):
        """Add an extract. Each keyword argument holds a source's rows as CSV, without `row_id` and `extract_date`."""
        for source, csv_text in csv_by_source.items():
            columns = SOURCE_COLUMNS.get(source) or dict(
                list(INPUT_TABLES[f"raw_{source}"].items())[1:]
            )
            rows = []
            for record in csv.reader(split_lines(csv_text)):
                self._rows += 1
                values = {
                    name: _TYPES[columns[name]][1](field)
                    for name, field in zip(columns, record)
                    if field
                }
                rows.append(
                    {
                        "row_id": self._rows,
                        "extract_date": date.fromisoformat(day),
                        **values,
                    }
                )
            self.add_rows(f"raw_{source}", rows)
        return self

    @property
    def sources(self):
        return Sources.read(self.spark, self.path)
