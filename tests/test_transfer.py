"""Tests for the export, validation and import of INTERLIS transfers."""

import gzip
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path
from urllib.parse import urlparse
from xml.etree import ElementTree

import pytest

from tests.support import exact
from tests.support.dataset import Dataset, assert_rows_equal
from tests.support.made_up import rectangle
from tests.test_publishing import list_part_files
from wellfield.cli import main
from wellfield.model import FOREIGN_KEYS, MODEL_TABLES
from wellfield.plans.migration.rows import NEXT_KEY
from wellfield.plans.publishing.federal import export_federal_transfer, import_transfer
from wellfield.sources.interlis import MODEL, write_transfer
from wellfield.sources.interlis_reader import read_objects
from wellfield.sources.scratch import get_shared_folder
from wellfield.sources.store import Store
from wellfield.sources.tables import open_tables

SAMPLE_DATE = date(2020, 2, 29)
DOCUMENT = {
    "art": "Hinweis",
    "titel": "Schutzzonenplan",
    "publiziertab": SAMPLE_DATE,
    "kanton": "SO",
}
DOCUMENT |= {"rechtsstatus": "inKraft"}
ZONE = {"typ": "S1", "istaltrechtlich": False, "astatus": 1, "bemerkungen_lang": "de"}
INVALID_MODEL = {
    "legal_status": [
        {"t_id": 1, "rechtsstatus": "inKraft", "rechtskraftdatum": SAMPLE_DATE}
    ],
    "legal_document": [
        DOCUMENT | {"t_id": 2, "offiziellertitel": "A & B", "textimweb": "http://a"},
        DOCUMENT
        | {
            "t_id": 3,
            "offiziellertitel": "\0",
            "textimweb": "http://b",
            "kanton": "so",
        },
    ],
    "protection_zone": [
        ZONE | {"t_id": 4, "geometrie": [rectangle(0, 0, 9, 9), rectangle(1, 1, 2, 2)]},
        ZONE
        | {"t_id": 5, "geometrie": [rectangle(0, 0, 9, 9), rectangle(8, 1, 12, 2)]},
        ZONE | {"t_id": 6, "geometrie": [rectangle(0, 0, 9, 0.0004)]},
    ],
    "zone_document": [
        {"t_id": key, "rechtsvorschrift": document, "zone_id": zone}
        for key, document, zone in [
            (7, 2, 4),
            (7, 2, 4),
            (8, 3, 4),
            (9, 2, 5),
            (10, 99, 4),
        ]
    ],
}

# Synthetic third-party transfer: namespace prefixes, indentation, a comment, custom order and IDs.
EXTERNAL_TRANSFER_XML = f"""<?xml version="1.0" encoding="UTF-8"?>
<i:TRANSFER xmlns:i="http://www.interlis.ch/INTERLIS2.3">
  <i:HEADERSECTION VERSION="2.3"><i:MODELS><i:MODEL NAME="{MODEL}"/></i:MODELS></i:HEADERSECTION>
  <i:DATASECTION><i:@ BID="b">
    <i:@.RechtsvorschriftGWSAreal>
      <i:GWSAreal REF="x-1"/> <i:Rechtsvorschrift REF="absent"/>
    </i:@.RechtsvorschriftGWSAreal >
    <!-- <i:@.Status TID="old"></i:@.Status> -->
    <i:@.GWSAreal TID='x-1'>
      <i:Status REF="ü"></i:Status> <i:Typ> see @.Status <![CDATA[<&>]]></i:Typ>
    </i:@.GWSAreal>
    <i:@.Status TID="ü"/>
  </i:@></i:DATASECTION>
</i:TRANSFER>""".replace("@", f"{MODEL}.GWSZonen")


def read_transfer_objects(spark, target) -> dict[str, ElementTree.Element]:
    xml_bytes = b"".join(
        file.read_bytes() for file in list_part_files(spark, target, "transfer")
    )
    elements = ElementTree.fromstring(xml_bytes).findall(".//*[@TID]")
    assert len({element.get("TID") for element in elements}) == len(elements)
    return {element.get("TID"): element for element in elements}


def test_invalid_model_is_fully_exported_but_fails_validation(spark, tmp_path, target):
    source = Dataset.write(tmp_path / "source", INVALID_MODEL).folder
    assert main(["export_federal_transfer", source, "--target", target]) == 1
    objects = read_transfer_objects(spark, target)
    assert sorted(int(re.sub(r"\D", "", tid)) for tid in objects) == list(range(1, 11))
    assert [
        (child.tag.split("}")[1], child.text) for child in objects["document2"]
    ] == [
        ("Art", "Hinweis"),
        ("Titel", "Schutzzonenplan"),
        ("OffiziellerTitel", "A & B"),
        ("Kanton", "SO"),
        ("publiziertAb", "2020-02-29"),
        ("Rechtsstatus", "inKraft"),
        ("TextImWeb", "http://a"),
    ]
    snapshot = Store(spark, target).snapshot()
    assert snapshot.notes["verdict"] == "failed"
    assert_rows_equal(
        snapshot["violation"].select("t_id", "rule", "bad_value"),
        [
            (3, "characters", "\0"),
            (3, "code_list", "so"),
            (5, "polygon", "misplaced_hole"),
            (6, "polygon", "self_crossing"),
        ],
    )


def test_valid_only_export_has_no_dangling_references(spark, tmp_path, target):
    source = Dataset.write(tmp_path / "source", INVALID_MODEL).folder
    report_rows = export_federal_transfer(
        spark, source, target, valid_only=True
    ).collect()
    assert read_transfer_objects(spark, target).keys() == {
        "status1",
        "document2",
        "zone4",
        "zonelink7",
    }
    assert ("zone_document", 1, 3, 0, True) in report_rows


def expected_transfer_value(column: str, value):
    if column == "geometrie" and not exact.is_missing(value):
        precision = Decimal("0.001")
        return [
            [
                [float(Decimal(repr(c)).quantize(precision, ROUND_HALF_UP)) for c in xy]
                for xy in ring
            ]
            for ring in value
        ]
    if isinstance(value, str):
        return re.sub("[\0-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]", "\ufffd", value)
    return None if column == "geometrie" else value


def test_export_import_round_trip_preserves_all_columns(spark, data, tmp_path, target):
    export_federal_transfer(spark, data.folder, f"{tmp_path}/transfer")
    import_transfer(spark, f"{tmp_path}/transfer", target)
    imported_tables = open_tables(spark, target)
    id_rows = imported_tables["transfer_id"].collect()
    key_mapping = {
        (name, int(re.sub("[a-z]", "", tid))): key for name, key, tid in id_rows
    }
    assert sorted(key_mapping.values()) == list(range(1, len(id_rows) + 1))
    for name in MODEL_TABLES:
        table_by_key_column = {"t_id": name, **FOREIGN_KEYS.get(name, {})}
        expected_rows = [
            [
                (
                    key_mapping.get((table_by_key_column[column], value))
                    if column in table_by_key_column
                    else expected_transfer_value(column, value)
                )
                for column, value in vars(row).items()
            ]
            for row in data.by_key(name).values()
        ]
        assert_rows_equal(imported_tables[name], expected_rows)


def test_compressed_transfer_matches_uncompressed(spark, tmp_path, target, monkeypatch):
    monkeypatch.setattr("wellfield.sources.interlis.OBJECTS_PER_FILE", 100)
    zones = [
        ZONE | {"t_id": n, "geometrie": [rectangle(0, 0, n, 9)]} for n in range(1, 251)
    ]
    source = Dataset.write(tmp_path / "source", {"protection_zone": zones}).folder
    files = {}
    for fmt in ("plain", "gzip"):
        with Store(spark, f"{tmp_path}/{fmt}").transaction() as txn:
            write_transfer(txn, "transfer", open_tables(spark, source), fmt == "gzip")
        files[fmt] = [
            f.read_bytes()
            for f in list_part_files(spark, f"{tmp_path}/{fmt}", "transfer")
        ]
    uncompressed, compressed = (b"".join(parts) for parts in files.values())
    assert gzip.decompress(compressed) == uncompressed and 5 * len(compressed) < len(
        uncompressed
    )
    assert max(gzip.decompress(part).count(b" TID=") for part in files["gzip"]) <= 100

    report_df = import_transfer(spark, f"{tmp_path}/gzip", target)
    assert_rows_equal(
        report_df.filter("row_count > 0"), [("protection_zone", 250, 250)]
    )
    keys_df = open_tables(spark, target)["protection_zone"].select("t_id")
    assert_rows_equal(keys_df, [(n,) for n in range(1, 251)])


def test_objects_are_staged_once_and_get_gapless_keys(spark, tmp_path, target):
    (delivery_dir := tmp_path / "delivery").mkdir()
    for index, part in enumerate(
        re.split("(?=<i:DATASECTION>|<!--)", EXTERNAL_TRANSFER_XML)
    ):
        (delivery_dir / f"{index}.xtf").write_text(part, "utf-8")
    scratch_dir = Path(urlparse(get_shared_folder(spark)).path)
    existing_files = set(scratch_dir.rglob("part-*"))
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    try:
        import_transfer(spark, str(delivery_dir), target)
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
    staged_df = spark.read.parquet(
        *map(str, set(scratch_dir.rglob("part-*")) - existing_files)
    )
    assert staged_df.filter("table_name IS NOT NULL").count() == 3
    snapshot = Store(spark, target).snapshot()
    assert_rows_equal(snapshot["transfer_id"].select("t_id"), [(1,), (2,), (3,)])
    assert snapshot.notes[NEXT_KEY] == 4


@pytest.mark.parametrize("share", ["128m", "400b"])
def test_reads_external_transfer_regardless_of_split_size(spark, tmp_path, share):
    (file := tmp_path / "delivery.xtf").write_text(EXTERNAL_TRANSFER_XML, "utf-8")
    spark.conf.set("spark.sql.files.maxPartitionBytes", share)
    try:
        objects_df = read_objects(spark, [str(file)])
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(
        objects_df.selectExpr("table_name", "tid", "attributes").collect()
    ) == [
        ("legal_status", "ü", {}),
        (
            "protection_site",
            "x-1",
            {"astatus": "ü", "typ": f" see {MODEL}.GWSZonen.Status <&>"},
        ),
        ("site_document", None, {"site_id": "x-1", "rechtsvorschrift": "absent"}),
    ]


def test_dangling_references_are_reported(spark, tmp_path):
    (file := tmp_path / "delivery.xtf").write_text(EXTERNAL_TRANSFER_XML, "utf-8")
    report_df = import_transfer(spark, str(file)).filter("row_count > 0")
    expected_rows = [
        ("legal_status", 1, 0),
        ("protection_site", 1, 0),
        ("site_document", 1, 1),
    ]
    assert_rows_equal(report_df, expected_rows)


@pytest.mark.parametrize(
    ("old", "new", "complaint"),
    [
        ("</i:TRANSFER>", "", "ParseError"),
        ("</i:Typ>", "", "ParseError"),
        (MODEL, "Nutzungsplanung_V1", "unknown class"),
        ("'x-1'", "'ü'", "repeated transfer ids"),
    ],
)
def test_corrupt_transfer_imports_nothing(spark, tmp_path, target, old, new, complaint):
    (file := tmp_path / "damaged.xtf").write_text(
        EXTERNAL_TRANSFER_XML.replace(old, new), "utf-8"
    )
    with pytest.raises(Exception, match=complaint):
        import_transfer(spark, str(file), target)
    assert Store(spark, target).version() == 0
