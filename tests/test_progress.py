"""Tests for progress per municipality and the grouping of open objects into work packages."""

import math
from collections import Counter
from itertools import pairwise
from statistics import pvariance

from tests.support import exact, expected
from tests.support.dataset import Dataset, assert_rows_equal, group_by_key
from tests.support.made_up import rectangle
from wellfield.plans.progress.parishes import (
    parish_completion,
    parish_progress,
    parish_worklist,
)
from wellfield.plans.progress.teams import cluster_open_objects, parish_work_packages
from wellfield.sources.tables import open_tables


def count_per_parish(data, objects) -> Counter:
    return Counter(
        parish.t_id for key in objects for parish in expected.parishes_of(data)[key]
    )


def test_progress_matches_worked_example(spark, tmp_path):
    # Synthetic documents: the third has no URL, and the fourth duplicates the title of the first.
    documents = [
        {
            "t_id": 1,
            "art": "Rechtsvorschrift",
            "offiziellertitel": "A",
            "textimweb": "http://x/1",
        },
        {"t_id": 2, "art": "Hinweis"},
        {"t_id": 3, "art": "Rechtsvorschrift", "offiziellertitel": "C"},
        {
            "t_id": 4,
            "art": "Rechtsvorschrift",
            "offiziellertitel": "A",
            "textimweb": "http://x/4",
        },
    ]
    # Municipality k spans x from 10k to 10k + 10. Zone 12 only touches municipality 2.
    zone_xmin = {11: 1, 12: 19, 13: 31, 14: 41}
    links = [(1, 11), (2, 11), (1, 12), (4, 12), (3, 13), (2, 14)]
    tables = {
        "parish": [
            {"t_id": k, "geometrie": [[rectangle(10 * k, 0, 10 * k + 10, 10)]]}
            for k in range(5)
        ],
        "legal_document": documents,
        "protection_zone": [
            {"t_id": key, "geometrie": [rectangle(x, 1, x + 1, 2)]}
            for key, x in zone_xmin.items()
        ],
        "zone_document": [
            {"t_id": key, "rechtsvorschrift": document_id, "zone_id": zone_id}
            for key, (document_id, zone_id) in enumerate(links)
        ],
    }
    progress_df = parish_progress(spark, Dataset.write(tmp_path, tables).folder)
    assert_rows_equal(
        progress_df.select("t_id", "done"), enumerate([True, False, False, False, True])
    )


def test_progress_is_written_as_a_layer(spark, data, target):
    open_counts = count_per_parish(data, expected.open_objects(data))
    rows = [(*row[:3], row[0] not in open_counts) for row in data.tuples("parish")]
    assert_rows_equal(parish_progress(spark, data.folder, target), rows)
    layer_df = open_tables(spark, target)["parish_progress"]
    assert_rows_equal(layer_df.drop("done", "aktualisiert_um"), data.tuples("parish"))
    assert layer_df.select("aktualisiert_um").dropna().distinct().count() == min(
        len(rows), 1
    )


def test_completion_counts_each_object_in_every_intersecting_parish(spark, data):
    linked = expected.linked_documents(data)
    open_keys = expected.open_objects(data)
    undocumented = {
        key for key, documents in linked.items() if not expected.binding(documents)
    }
    states = (linked.keys() - open_keys - undocumented, open_keys, undocumented)
    counters = [count_per_parish(data, objects) for objects in states]
    rows = []
    for parish in data["parish"]:
        counts = [counter[parish.t_id] for counter in counters]
        rows.append(
            (parish.t_id, *counts, counts[0] / sum(counts) if any(counts) else None)
        )
    assert_rows_equal(parish_completion(spark, data.folder), rows)


def test_worklist_reports_blocking_documents(spark, data):
    blocked_counts = Counter()
    for key, linked in expected.linked_documents(data).items():
        documents = expected.binding(linked)
        titles, urls = [d.offiziellertitel for d in documents], [
            d.textimweb for d in documents
        ]
        blockers = {
            (document.t_id, title is None, url is None)
            for document, title, url in zip(documents, titles, urls, strict=True)
            if None in (title, url) or titles.count(title) > 1 or urls.count(url) > 1
        }
        blocked_counts.update(
            (p.t_id, *b) for p in expected.parishes_of(data)[key] for b in blockers
        )
    rows = [(*key[:2], count, *key[2:]) for key, count in blocked_counts.items()]
    assert_rows_equal(parish_worklist(spark, data.folder), rows)


def test_work_packages_share_no_open_object(spark, data):
    parish_groups = [
        [p.t_id for p in expected.parishes_of(data)[key]]
        for key in expected.open_objects(data)
    ]
    parishes = {parish for keys in parish_groups for parish in keys}
    packages = exact.components(
        parishes, [pair for keys in parish_groups for pair in pairwise(keys)]
    )
    rows = [
        (
            parish,
            min(package),
            len(package),
            sum(not package.isdisjoint(keys) for keys in parish_groups),
        )
        for parish, package in packages.items()
    ]
    assert_rows_equal(parish_work_packages(spark, data.folder), rows)


def scatter(rows) -> float:
    return len(rows) and len(rows) * sum(
        pvariance([row[axis] for row in rows]) for axis in "xy"
    )


def test_clusters_are_compact_and_converged(spark, data):
    result = cluster_open_objects(spark, data.folder).collect()
    open_keys = expected.open_objects(data)
    boxes = {
        (layer, row.t_id): exact.box(row.geometrie)
        for layer, row in expected.get_rows_with_geometry(data)
    }
    centres = [
        (*key, (box[0] + box[2]) / 2, (box[1] + box[3]) / 2)
        for key, box in boxes.items()
        if key in open_keys
    ]
    assert_rows_equal([row[:4] for row in result], centres)

    clusters = group_by_key(result, lambda row: row[4:])
    assert len({cluster[0] for cluster in clusters} & set(range(8))) == len(clusters)
    distances = [math.dist(row[2:4], row[5:]) for row in result]
    min_distances = [
        min(math.dist(row[2:4], cluster[1:]) for cluster in clusters) for row in result
    ]
    assert all(
        actual <= minimum + 1e-6
        for actual, minimum in zip(distances, min_distances, strict=True)
    )
    cost = sum(distance**2 for distance in distances)
    assert cost <= scatter(result) / 3
    assert sum(map(scatter, clusters.values())) >= 0.99 * cost
