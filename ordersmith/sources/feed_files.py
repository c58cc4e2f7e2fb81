"""Parsing landed feed files: customer CSV and order XML.

Input is a DataFrame of whole files, ``file_name`` and ``body`` (what
``read_landed_files`` gives, or the landed-files table), and ``load_date``
where it is known. Files are independent, so each is parsed in whichever task
holds it, with no shuffle: many files parse in parallel. Python's CSV reader
and XML parser do the reading, as Spark's own readers neither tell whether a
whole file is well-formed nor give a record's position in it.
"""

from __future__ import annotations

import csv
import io
import re
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.config import CUSTOMER_FIELDS, ORDER_TAGS

CUSTOMER_SCHEMA = ", ".join(f"{name} string" for name in (*CUSTOMER_FIELDS, "file_name")) + ", line_no int, load_date date"
ORDER_LINE_SCHEMA = ", ".join(f"{name} string" for name in (*ORDER_TAGS, "file_name")) + ", line_no int, load_date date"


def read_landed_files(spark: SparkSession, path: str) -> DataFrame:
    """Whole files under ``path`` as (file_name, body, load_date); the day is
    that of the file's last change."""
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("body"),
        F.to_date("_metadata.file_modification_time").alias("load_date"))


def stream_landed_files(spark: SparkSession, path: str) -> DataFrame:
    """Whole files as they land under ``path``, each once, as (file_name, feed,
    load_date, body). Files lie in a folder for each day, ``load_date=...``;
    those that end in .csv are customer files, the others order files."""
    name = F.col("_metadata.file_path")
    return (spark.readStream.schema("value string, load_date date").option("wholetext", "true").format("text").load(path)
            .select(name.alias("file_name"), F.when(name.endswith(".csv"), "customers").otherwise("orders").alias("feed"),
                    "load_date", F.col("value").alias("body")))


def customer_records(body: str, file_name: str) -> list[tuple]:
    """The four customer fields of every record after the header, taken by
    header name, and the record's position among the non-empty ones."""
    csv.field_size_limit(sys.maxsize)
    # Only CRLF and LF end a record. A character that the file lacks stands in
    # for other carriage returns, which the reader would take for record ends.
    unused = next(c for c in map(chr, range(0xE000, 0xF900)) if c not in body)
    text = re.sub(r"\r(?!\n)", unused, body.removeprefix("\ufeff"))
    records = [record for record in csv.reader(io.StringIO(text, newline="")) if record]
    if not records:
        return []
    missing = [name for name in CUSTOMER_FIELDS if name not in records[0]]
    if missing:
        raise ValueError(f"customer file lacks column {missing[0]}: {file_name}")
    places = [records[0].index(name) for name in CUSTOMER_FIELDS]
    return [(*((record[p].replace(unused, "\r") if p < len(record) else None) or None for p in places), number)
            for number, record in enumerate(records[1:], 2)]


class _OrderElements:
    """Collects the tag texts of ``<order>`` elements while a file is parsed."""

    def __init__(self):
        self.found: list[dict[str, list[str]]] = []
        self.open: list[str] = []
        self.text: list[str] | None = None

    def start(self, name: str, _: dict) -> None:
        self.open.append(name)
        if self.open == ["orders", "order"]:
            self.found.append({})
        elif self.open[:-1] == ["orders", "order"] and name in ORDER_TAGS and name not in self.found[-1]:
            self.text = self.found[-1][name] = []

    def end(self, _: str) -> None:
        self.open.pop()
        if len(self.open) == 2:
            self.text = None

    def characters(self, text: str) -> None:
        if self.text is not None:
            self.text.append(text)


def order_elements(body: str) -> list[tuple] | None:
    """The six tag texts of every ``<order>`` below the root ``<orders>``, and
    its position; None if the text is not one well-formed XML document. Tags
    are compared as written, whatever namespaces are declared."""
    # The text is decoded already, whatever encoding it declares.
    parser, elements = expat.ParserCreate("utf-8"), _OrderElements()
    parser.StartElementHandler, parser.EndElementHandler = elements.start, elements.end
    parser.CharacterDataHandler = elements.characters
    try:
        parser.Parse(body.encode("utf-8"), True)
    except (expat.ExpatError, UnicodeEncodeError):
        return None
    return [(*("".join(order[tag]) if tag in order else None for tag in ORDER_TAGS), number)
            for number, order in enumerate(elements.found, 1)]


def _parsed(files: DataFrame, parse: Callable[[str, str], list[tuple]], fields: tuple[str, ...]) -> DataFrame:
    """A row for each record that ``parse`` finds in a file."""
    dated = "load_date" in files.columns
    schema = pa.schema([*((name, pa.string()) for name in (*fields, "file_name")), ("line_no", pa.int32()),
                        *([("load_date", pa.date32())] if dated else [])])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                found = [(*record[:-1], file["file_name"], record[-1], *([file["load_date"]] if dated else []))
                         for record in parse(file["body"], file["file_name"])]
                columns = zip(*found, strict=True) if found else [[]] * len(schema)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, schema.types, strict=True)], schema=schema)

    ddl = ", ".join(f"{name} string" for name in (*fields, "file_name")) + ", line_no int" + ", load_date date" * dated
    return files.select("file_name", "body", *["load_date"] * dated).mapInArrow(rows, ddl)


def parse_customer_csv(files: DataFrame) -> DataFrame:
    """One raw customer record per data record of every file.

    The first non-empty record is the header; the four customer fields are
    bound by header name, whatever the order and number of columns, and other
    columns are ignored. Fields keep their exact text, line feeds inside quotes
    included; an empty field is null. line_no is the record's position among
    the file's non-empty records, the header being 1. A file without one of
    the four columns fails the job; an empty file gives no rows.
    """
    return _parsed(files, customer_records, CUSTOMER_FIELDS)


@dataclass(frozen=True)
class ParsedOrderFiles:
    """Order lines of the well-formed files and the names of the others."""

    lines: DataFrame
    malformed: DataFrame


def parse_order_xml(files: DataFrame) -> ParsedOrderFiles:
    """One raw record per ``<order>`` child of each file's root, with the
    text of its six tags as written (first value of a repeated tag, null for
    a missing one, '' for an empty one) and its position among the root's
    ``<order>`` children. A file that is not exactly one well-formed XML
    document gives no rows and is listed as malformed."""

    @F.pandas_udf("boolean")
    def well_formed(bodies):
        return bodies.map(lambda body: order_elements(body) is not None)

    named = ["file_name", *(["load_date"] if "load_date" in files.columns else [])]
    return ParsedOrderFiles(
        _parsed(files, lambda body, _: order_elements(body) or [], ORDER_TAGS),
        files.where(~well_formed("body")).select(*named).distinct())


@dataclass(frozen=True)
class FileRecords:
    """Records of landed files: customer rows, order lines, and the names of
    the order files that aren't well-formed."""

    customers: DataFrame
    lines: DataFrame
    malformed: DataFrame


def store_records(files: DataFrame, path: str) -> FileRecords:
    """Parse customer and order files (file_name, feed, load_date, body), write
    their records under ``path`` and return them read back, so that no file is
    parsed again for each use."""
    spark = files.sparkSession
    orders = parse_order_xml(files.where("feed = 'orders'"))
    found = {"customers": parse_customer_csv(files.where("feed = 'customers'")), "lines": orders.lines, "malformed": orders.malformed}
    for name, records in found.items():
        records.write.mode("overwrite").parquet(f"{path}/{name}")
    return FileRecords(**{name: spark.read.schema(records.schema).parquet(f"{path}/{name}") for name, records in found.items()})
