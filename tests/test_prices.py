import csv
import io

import pytest

from fleetlens.sources.prices import (
    header_names, normalize_name, parse_records, prices_table, read_staging, write_staging,
)

HEADER = ["SKU", "TermType", "PriceDescription", "PricePerUnit", "Location", "Instance Type", "vCPU",
          "Pre Installed S/W", "Lease Contract Length"]


def line(fields):
    out = io.StringIO()
    csv.writer(out, quoting=csv.QUOTE_ALL, lineterminator="").writerow(fields)
    return out.getvalue()


def price_lines(spark, records):
    # Made-up price list: a five-line preamble, the header, then records.
    lines = [line(["FormatVersion", "v1.0"]), line(["Disclaimer", "test only"]), line(["Publication Date", "x"]),
             line(["Version", "1"]), line(["OfferCode", "AmazonEC2"]), line(HEADER)]
    lines += [line(r) for r in records]
    return spark.createDataFrame([(i + 1, t) for i, t in enumerate(lines)], "line_no bigint, line string")


RECORDS = [
    ["A1", "OnDemand", 'has "quotes", commas', "0.0116000000", "US East (N. Virginia)", "t2.micro", "1", "NA", ""],
    ["B2", "OnDemand", "pipe | inside", "0.0000000000", "EU (Ireland)", "m5.large", "2", "SQL Web", ""],
    ["B2", "OnDemand", "pipe | inside", "0.0000000000", "EU (Ireland)", "m5.large", "2", "SQL Web", ""],
    ["C3", "Reserved", "  padded  ", "12.5", "Any", "", "", "NA", "1yr"],
]


def test_header_and_names(spark):
    lines = price_lines(spark, RECORDS)
    assert header_names(lines) == HEADER
    assert [normalize_name(n) for n in HEADER][5:8] == ["instance_type", "vcpu", "pre_installed_s/w"]


def test_prices_table_types_and_exact_text(spark):
    rows = prices_table(price_lines(spark, RECORDS)).orderBy("sku").collect()
    assert len(rows) == 4
    assert rows[0]["pricedescription"] == 'has "quotes", commas'
    assert rows[0]["priceperunit"] == 0.0116 and rows[0]["vcpu"] == 1
    assert rows[0]["lease_contract_length"] == ""
    assert rows[3]["pricedescription"] == "  padded  " and rows[3]["vcpu"] is None
    assert rows[0]["pre_installed_s/w"] == "NA"


def test_staging_round_trip_keeps_every_field(spark, scratch_dir):
    lines = price_lines(spark, RECORDS)
    names = header_names(lines)
    records = parse_records(lines, names)
    write_staging(records, names, f"{scratch_dir}/staged")
    text = "".join(open(p).read() for p in sorted(__import__("glob").glob(f"{scratch_dir}/staged/part-*")))
    assert '"pipe | inside"' in text and '"has ""quotes"", commas"' in text
    assert "|OnDemand|" in text
    back = read_staging(spark, f"{scratch_dir}/staged", infer_types=False)
    assert back.columns == HEADER
    got = sorted(tuple("" if v is None else v for v in r) for r in back.collect())
    assert got == sorted(tuple(r) for r in RECORDS)
    typed = read_staging(spark, f"{scratch_dir}/staged", infer_types=True)
    assert dict(typed.dtypes)["PricePerUnit"] == "double"


def test_parsing_matches_python_csv_on_random_records(spark):
    import random

    from fleetlens.sources.prices import parse_records

    rng = random.Random(11)
    alphabet = 'ab ,"|\\\'x.$-/é'
    records = [["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 10))) for _ in HEADER] for _ in range(300)]
    lines = price_lines(spark, records)
    parsed = parse_records(lines, HEADER).orderBy("line_no").collect()
    assert [[r[name] for name in HEADER] for r in parsed] == records


def test_reading_the_csv_file_matches_the_line_table(spark, scratch_dir):
    from fleetlens.sources.prices import prices_from_file

    # Made-up records with empty, missing and repeated fields, one like a line of the preamble.
    odd = [["y", "1", "", "3"], ["E5"], ["Version", "1"], [""] * len(HEADER), HEADER]
    lines = price_lines(spark, RECORDS + odd)
    with open(f"{scratch_dir}/prices.csv", "w") as out:
        for row in sorted(lines.collect()):
            out.write(row.line + "\n")
    from_file = prices_from_file(spark, f"{scratch_dir}/prices.csv")
    assert sorted(from_file.collect()) == sorted(prices_table(lines).collect())


def test_staging_returns_short_records_and_rejects_changed_ones(spark, scratch_dir, monkeypatch):
    from fleetlens.plans import prices

    # Made-up records: some lack their last fields, one is all empty, some hold every kind of mark.
    short = [["D4", "OnDemand", "no location", "1.5"], ["E5"], [""] * len(HEADER), ['"', "\\", '\\"', "|", " ", "'", '"|"', "a\\", "#"]]
    lines = price_lines(spark, RECORDS + short)
    lines.write.parquet(f"{scratch_dir}/price_lines.parquet")
    staged = prices.stage_prices(spark, scratch_dir, out=f"{scratch_dir}/staged").orderBy("line_no").collect()
    assert [r["sku"] for r in staged] == [r[0] for r in RECORDS + short]
    assert [r["line_no"] for r in staged] == list(range(7, 15))

    monkeypatch.setattr(prices, "write_staging", lambda records, *rest: write_staging(records.where("SKU != 'E5'"), *rest))
    with pytest.raises(ValueError, match="E5"):
        prices.stage_prices(spark, scratch_dir, out=f"{scratch_dir}/changed")
