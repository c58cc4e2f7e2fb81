"""Parsing of landed customer CSV and order XML files. The file contents
below are made up for the test."""

import pytest

from ordersmith.sources import feed_files
from ordersmith.sources.feed_files import parse_customer_csv, parse_order_xml

CSV_A = ("customer_id,customer_name,mobile_number,region\r\n"
         'C1,"Doe, Jane",0012345678,West\r\n'
         '\r\n'
         'C2,"Say ""hi""",9876543210, NA \r\n'
         ",,,\r\n")
CSV_B = ("region,extra,mobile_number,customer_id,customer_name\n"
         "North,x,9999999999,C3,Name Three\n")
CSV_BAD = "customer_id,customer_name,mobile_number\nC4,N,1\n"

XML_GOOD = ("<orders>\r\n  <!-- a comment -->\r\n  <order>\r\n    <order_id> O1 </order_id>\r\n"
            "    <mobile_number>111</mobile_number><order_date_time>2025-01-01T10:00:00Z</order_date_time>"
            "<sku_id>S1</sku_id><sku_id>S9</sku_id><sku_count></sku_count><total_amount>10</total_amount>"
            "<note>ignored</note>\r\n  </order>\r\n"
            "  <order><order_id>O2</order_id></order>\r\n</orders>\r\n")
XML_CUT = "<orders><order><order_id>O3</order_id></order><order><order_id>O4</ord"


def test_csv_binds_by_header_name(spark):
    files = spark.createDataFrame([("a.csv", CSV_A), ("b.csv", CSV_B)], "file_name string, body string")
    rows = sorted((tuple(r) for r in parse_customer_csv(files).collect()), key=lambda r: (r[4], r[5]))
    assert rows == [
        ("C1", "Doe, Jane", "0012345678", "West", "a.csv", 2),
        ("C2", 'Say "hi"', "9876543210", " NA ", "a.csv", 3),
        (None, None, None, None, "a.csv", 4),
        ("C3", "Name Three", "9999999999", "North", "b.csv", 2),
    ]


def test_csv_missing_column_fails(spark):
    files = spark.createDataFrame([("c.csv", CSV_BAD)], "file_name string, body string")
    with pytest.raises(Exception, match="lacks column region"):
        parse_customer_csv(files).collect()


def test_xml_elements_and_malformed_files(spark):
    files = spark.createDataFrame([("g.xml", XML_GOOD), ("cut.xml", XML_CUT)], "file_name string, body string")
    parsed = parse_order_xml(files)
    rows = sorted((tuple(r) for r in parsed.lines.collect()), key=lambda r: (r[6], r[7]))
    assert rows == [
        (" O1 ", "111", "2025-01-01T10:00:00Z", "S1", "", "10", "g.xml", 1),
        ("O2", None, None, None, None, None, "g.xml", 2),
    ]
    assert [r.file_name for r in parsed.malformed.collect()] == ["cut.xml"]


def test_csv_of_any_width_with_quoted_line_feeds(spark):
    wide = ",".join(f"extra{i}" for i in range(40))
    body = (f"{wide},customer_id,customer_name,mobile_number,region\n"
            + ",".join("x" * 40) + ',C5,"Two\nlines",5,East')
    rows = parse_customer_csv(spark.createDataFrame([("w.csv", body)], "file_name string, body string")).collect()
    assert [tuple(r) for r in rows] == [("C5", "Two\nlines", "5", "East", "w.csv", 2)]


def test_xml_is_read_whole_or_listed(spark):
    order = "<order><order_id>O</order_id></order>"
    good = {"space": f"<orders>{order}</orders >", "closed": "<orders/>", "after": f"<orders>{order}</orders><?done?>",
            "cdata": "<orders><order><order_id><![CDATA[O]]></order_id></order></orders>"}
    bad = {"two roots": "<orders/><orders/>", "ampersand": "<orders>&</orders>", "crossed": "<orders><a><b></a></b></orders>",
           "text after": "<orders/>x", "empty": ""}
    parsed = parse_order_xml(spark.createDataFrame(list({**good, **bad}.items()), "file_name string, body string"))
    assert {r.file_name for r in parsed.malformed.collect()} == set(bad)
    assert {(r.file_name, r.order_id) for r in parsed.lines.collect()} == {("space", "O"), ("after", "O"), ("cdata", "O")}


def test_only_line_feeds_end_csv_records():
    """A byte-order mark is dropped; other carriage returns are text. Made-up file."""
    body = '\ufeffcustomer_id,customer_name,mobile_number,region\r\nA,Ann\rLee,1,"We\rst\r\nEnd"\nB,\r,2,\r\n'
    assert feed_files.customer_records(body, "") == [("A", "Ann\rLee", "1", "We\rst\r\nEnd", 2), ("B", "\r", "2", None, 3)]


def test_order_tags_are_read_whatever_their_namespaces():
    order = "<order><order_id> O1 <b>x</b></order_id><order_id>O2</order_id><sku_id/><note><sku_count>9</sku_count></note>{}</order>"
    row = (" O1 x", None, None, "", None, None, 1)
    assert feed_files.order_elements(f'<orders xmlns="urn:shop">{order.format("")}</orders>') == [row]
    assert feed_files.order_elements(f"<orders>{order.format('<x:note>1</x:note>')}</orders>") == [row]
    assert feed_files.order_elements(f"<other>{order.format('')}</other>") == []
    assert feed_files.order_elements(f"<orders>{order.format('')}</orders>text") is None
