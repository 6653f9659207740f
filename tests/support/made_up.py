"""A small synthetic dataset covering every edge case the tables may contain.

All rows are synthetic test data, including the URLs and the corrupted strings and bytes.
"""

from __future__ import annotations

import math
import random
import struct
from datetime import date

from tests.support.exact import to_wkb
from wellfield import model

# The origin aligns with both the spatial join grid and the map tiles, so many geometries
# end exactly on cell and tile boundaries.
X0, Y0 = 2_560_000.0, 1_152_000.0

TEXTS = (
    *("Plan A", "plan a", " Plan\tA ", "Plan\N{NO-BREAK SPACE} A"),
    *("Zürich", "Zu\N{COMBINING DIAERESIS}rich", "ZÜRICH", "İΟΣ"),
    *(
        "",
        " ",
        "\n",
        "a\r\nb\rc\n",
        '"',
        'say "x", y',
        "\\",
        "\\N",
        "null",
        "#",
        '"\x00b\x1b',
    ),
    *("<a href='x'>&amp;]]></a>", "\N{DROPLET}\N{BYTE ORDER MARK}\N{LINE SEPARATOR}"),
    "long " * 3000,
    *("long " * 3000 + "tail", None, None, None),
)
DATES = (
    date(1999, 5, 1),
    date(2000, 12, 31),
    date(2001, 1, 1),
    date(2005, 3, 1),
    date(2005, 9, 9),
)
VERSION_DATES = (
    *(date(year, 12, 31) for year in (2018, 2019, 2021)),
    date(2022, 1, 1),
    None,
)


def rectangle(left, bottom, right, top) -> list:
    """Build a closed rectangular ring from bounds given in metres relative to (X0, Y0)."""
    corners = (
        (left, bottom),
        (right, bottom),
        (right, top),
        (left, top),
        (left, bottom),
    )
    return [(X0 + x, Y0 + y) for x, y in corners]


def circle(x, y, radius, num_points) -> list:
    """Build a closed circular ring whose coordinates use full double precision."""
    angles = (
        2 * math.pi * (k % num_points) / num_points for k in range(num_points + 1)
    )
    return [
        (X0 + x + radius * math.cos(a), Y0 + y + radius * math.sin(a)) for a in angles
    ]


def generate_lattice_polygon(rng: random.Random, max_offset_cells: int = 12) -> list:
    """Generate a polygon on a coarse lattice, where edges often touch, cross or are collinear."""
    x, y = (250 * rng.randint(-max_offset_cells, max_offset_cells) for _ in "xy")

    def generate_points(count):
        offsets = (250 * rng.randint(0, 4) for _ in range(2 * count))
        return [(X0 + x + next(offsets), Y0 + y + next(offsets)) for _ in range(count)]

    def close_ring(ring):
        return [*ring, ring[0]]

    square = rectangle(x, y, x + 750, y + 750)
    hole = rectangle(x + 250, y + 250, x + 500, y + 500)
    return rng.choice(
        (
            [square],
            [hole],
            [square[::-1], hole],
            [square[:-1]],
            [square[:2] + square[1:], []],
            [close_ring(generate_points(3))],
            [close_ring(generate_points(5))],
            [close_ring(generate_points(7)), close_ring(generate_points(4))],
            [generate_points(rng.randint(1, 2))],
            [circle(x, y, rng.uniform(10, 1500), 40)],
        )
    )


def _missing_polygons() -> list:
    square = rectangle(0, 0, 500, 500)
    invalid_points = (None, (X0, None), (math.nan, Y0), (X0, math.inf))
    return [
        None,
        [],
        [[]],
        [square, None],
        *([[*square, point]] for point in invalid_points),
    ]


def _generate_polygons(rng: random.Random, count: int) -> list:
    polygons = [generate_lattice_polygon(rng) for _ in range(count)]
    reoriented = [
        [(ring[1:] + ring[1:2])[::-1] for ring in polygon] for polygon in polygons[:4]
    ]
    outliers = [
        [rectangle(x_offset, 0, x_offset + 10, 10)]
        for x_offset in (8500, 40_000 + count * 1000)
    ]
    return polygons + polygons[:3] + reoriented + outliers + _missing_polygons()


def _generate_wkb_values(rng: random.Random, count: int) -> list:
    def generate_wkb():
        multi = rng.random() < 0.7
        parts = [
            generate_lattice_polygon(rng, 3) for _ in range(rng.choice((1, 1, 2, 3)))
        ]
        member_encoding = rng.choice((None, None, (2056, ">")))
        srid = rng.choice((2056, 2056, 21781, None))
        return to_wkb(
            parts if multi else parts[0],
            multi,
            srid,
            rng.choice("<<>"),
            member_encoding,
        )

    square = [rectangle(0, 0, 9, 9)]
    edge_cases = [
        *(
            None,
            b"",
            generate_wkb()[:-3],
            generate_wkb()[:7],
            generate_wkb() + b"\0",
            b"\2" + generate_wkb()[1:],
        ),
        *(to_wkb([], True, 2056), to_wkb([[]], False), to_wkb([[], square], True)),
        to_wkb([[*square[0], (math.nan, 1.0)]], False),
        struct.pack("<BII4d", 1, 2, 2, 0, 0, 1, 1),
        struct.pack("<BIII", 1, 3, 2**32 - 1, 2**32 - 1),
    ]
    return [generate_wkb() for _ in range(count)] + edge_cases * 2


def _build_parish_geometries() -> list:
    grid_cells = [
        [[rectangle(x, y, x + 2000, y + 2000)]]
        for x in (-4000, -2000, 0)
        for y in (-2000, 0, 2000)
    ]
    hole = rectangle(2500, 500, 3500, 1500)
    return grid_cells + [
        [[rectangle(2000, 0, 4000, 2000), hole]],
        [[hole], [circle(3000, -1500, 1400, 60)], []],
        [[rectangle(-3000, -3500, 0, -2000)], [rectangle(-1000, -3000, 1000, -2000)]],
        [[rectangle(20_000, 20_000, 21_000, 21_000)]],
        [[rectangle(0, 0, 3000, 0)]],
        [[hole], None],
        [],
        None,
    ]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all twelve tables. Keys start at 1 in each table, so they collide across tables."""
    rng = random.Random(seed)

    def build_table(key_column, count, **columns):
        """Build rows from column specs: a value list, a tuple to sample, or a function of the key."""

        def generate_value(spec, row_id):
            if isinstance(spec, list):
                return spec[row_id - 1]
            return spec(row_id) if callable(spec) else rng.choice(spec)

        return [
            {
                key_column: row_id,
                **{
                    name: generate_value(spec, row_id) for name, spec in columns.items()
                },
            }
            for row_id in range(1, count + 1)
        ]

    def make_text_generator(template, *edge_cases):
        return lambda row_id: (
            template.format(row_id) if rng.random() < 0.7 else rng.choice(edge_cases)
        )

    def build_foreign_key_choices(count):
        return (*range(1, count + 4), *[1] * (count // 3), None, None)

    def build_legacy_table(count, **columns):
        geometries = _generate_wkb_values(rng, count)
        archive_dates = (*VERSION_DATES, date(9999, 1, 1))
        archive_flags = (*[0] * 8, *[1] * 4, 2, None)
        version_columns = {
            "archive": archive_flags,
            "new_date": VERSION_DATES,
            "archive_date": archive_dates,
        }
        return build_table(
            "ogc_fid",
            len(geometries),
            wkb_geometry=geometries,
            **version_columns,
            **columns,
        )

    def build_layer_table(count, **columns):
        geometries = _generate_polygons(rng, count)
        columns = {"bemerkungen": TEXTS, "bemerkungen_lang": languages, **columns}
        return build_table(
            "t_id",
            len(geometries),
            geometrie=geometries,
            identifikator=TEXTS,
            **columns,
        )

    def build_link_table(count, **foreign_keys):
        rows = build_table("t_id", count, **foreign_keys)
        return rows + rng.choices(rows, k=count // 15)

    languages = ("de", "de", "fr", "", None)
    flags = (*(True, False) * 3, None)
    states = (*model.LEGAL_STATES * 3, "inkraft", None)
    dates = (*DATES * 2, None)
    designation_columns = {
        "kantonaletypbezeichnung": (
            *[None] * 6,
            "S3P",
            "a S3P",
            "_NULL_",
            "xNULLx",
            "",
        ),
        "kantonaletypbezeichnung_lang": languages,
    }
    malformed_lineage = (
        "Altdaten-FID: 3-1 checked",
        "Altdaten-FID: 03-1",
        " Altdaten-FID: 4-1",
        None,
    )
    lineage_generator = make_text_generator("Altdaten-FID: {}-1", *malformed_lineage)
    tables = {
        "legacy_zone": build_legacy_table(
            130,
            zone=(
                *("GZ1", "SARE") * 4,
                "GZ2",
                "GZ2B ",
                " GZ3",
                "GZ3\t",
                "gz1",
                "SARE ",
                "",
                None,
            ),
            rrbnr=(7, 7, 12, 2005, None),
            rrb_date=(*DATES, None),
        ),
        "legacy_inflow": build_legacy_table(
            40,
            typ=("Zo", "Zu", "Zu ", "Zo\N{NO-BREAK SPACE}", None),
            name=TEXTS,
            im_kanton=(*[1.0] * 6, 0.0, -0.0, 0.1, math.nan, math.inf, None),
        ),
        "legacy_sector": build_legacy_table(
            20,
            zone=("B", "O", " U", "u", None),
            erfasser=TEXTS,
            erf_datum=(0, 1999, 20040231, None),
        ),
        "parish": build_table(
            "t_id",
            len(_build_parish_geometries()),
            geometrie=_build_parish_geometries(),
            gemeindename=TEXTS,
            bfs_gemeindenummer=(*range(1, 8), None),
        ),
        "protection_zone": build_layer_table(
            70,
            typ=(
                *("S1", "S2", "S3") * 4,
                "S3_kantonal",
                "S3_Kantonal",
                "Umbauproblem: x",
                None,
            ),
            bemerkungen=lineage_generator,
            istaltrechtlich=flags,
            astatus=build_foreign_key_choices(12),
            **designation_columns,
        ),
        "protection_site": build_layer_table(
            12,
            typ=(*["Areal"] * 5, "Areal ", None),
            istaltrechtlich=flags,
            astatus=build_foreign_key_choices(12),
        ),
        "protection_sector": build_layer_table(
            14, typ=("Ao", "Au", "UB", "Zu", "zo", None), **designation_columns
        ),
        "legal_status": build_table(
            "t_id",
            12,
            rechtsstatus=states,
            rechtskraftdatum=dates,
            bemerkungen=(None, None, "ok", "", "a\r\nb"),
            kantonalerstatus=(None, "genehmigt"),
            kantonalerstatus_lang=languages,
        )
        + [{"t_id": 2**40}],
        "legal_document": build_table(
            "t_id",
            70,
            art=(
                *[model.BINDING] * 6,
                model.LEGAL_BASIS,
                model.HINT,
                model.HINT,
                "hinweis",
                None,
            ),
            titel=(*model.DOCUMENT_KINDS * 3, "_ANDERE", "Plan", None),
            offiziellertitel=make_text_generator("Title {}", *TEXTS),
            textimweb=make_text_generator(
                "https://example.org/{}", "https://example.org/", "ftp://x", "", None
            ),
            abkuerzung=("RRB", "", None),
            offiziellenr=("7", "12a", "2005", "", None),
            kanton=("SO", "", None),
            gemeinde=(*range(8), 9999, 10_000, None),
            publiziertab=dates,
            rechtsstatus=states,
            dokument=(None, None, b"", bytes(range(256))),
        ),
        "zone_document": build_link_table(
            190,
            rechtsvorschrift=build_foreign_key_choices(76),
            zone_id=build_foreign_key_choices(87),
        ),
        "site_document": build_link_table(
            55,
            rechtsvorschrift=build_foreign_key_choices(76),
            site_id=build_foreign_key_choices(29),
        ),
        "document_hint": build_link_table(
            110,
            ursprung=build_foreign_key_choices(76),
            hinweis=build_foreign_key_choices(76),
        ),
    }
    documents_to_duplicate = rng.choices(tables["legal_document"][:8], k=6)
    tables["legal_document"] += [
        row | {"t_id": key} for key, row in enumerate(documents_to_duplicate, 71)
    ]
    tables["legal_document"].append({"t_id": -5})

    # Zones 20 and 21 match their legacy source; zone 22 simulates a later geometry edit.
    for key in (20, 21, 22):
        zone = tables["protection_zone"][key - 1]
        polygon = [rectangle(0, key, 99, 99)]
        zone.update(typ="S1", bemerkungen=f"Altdaten-FID: {key}-1", geometrie=polygon)
        source_wkb = to_wkb([polygon[0][::-1]] if key == 22 else polygon, False)
        tables["legacy_zone"][key - 1].update(
            zone="GZ1", archive=0, wkb_geometry=source_wkb
        )
    return tables
