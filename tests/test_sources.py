from __future__ import annotations

import gzip
import zipfile
from contextlib import nullcontext
from pathlib import Path

import pytest

from homeworth.session import map_concurrently
from homeworth.sources import files, manifest, scratch
from homeworth.sources.archives import REGISTER_MEMBER, read_address_archives
from homeworth.sources.catalog import build_catalog_manifest, load_catalog
from homeworth.sources.tables import read_table, create_small_table
from homeworth.sources.versioned import (
    KeyedTable,
    PartitionedTable,
    publish,
    publish_table,
    read_published,
)
from tests.support import settings


def write_text(path: Path, text: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        gzip.compress(text.encode()) if path.suffix == ".gz" else text.encode()
    )


def test_temporary_scratch_deletes_its_own_tables_unless_retained(spark):
    preexisting = scratch.stage(spark.range(1))
    with scratch.temporary_scratch(spark) as retain:
        retained, deleted = map_concurrently(
            spark, scratch.stage, [spark.range(2), spark.range(3)]
        )
        retain(retained)
    assert [
        files.exists(spark, staged.path) for staged in (preexisting, retained, deleted)
    ] == [True, True, False]


def test_catalog_unions_files_by_column_name_from_nested_directories(spark, tmp_path):
    write_text(tmp_path / "osm/a.csv.gz", 'CODE;LNG;LAT\nSHOP;1;2\n"";3;4\n')
    write_text(tmp_path / "osm/b.csv.gz", "lat;note;code\n6;unused;BANK\n")
    write_text(tmp_path / "new [2]/100% ñ/osm/c.csv.gz", "\ufefflat;lng;code\n8;7;\n")
    write_text(tmp_path / "osm/plain.csv", "code;lng;lat\nSKIPPED;0;0\n")
    write_text(tmp_path / "osm/deeper/d.csv.gz", "code;lng;lat\nSKIPPED;0;0\n")
    write_text(tmp_path / "pois/metro.csv", "kind;lon;lat\nmetro;1;2\n")
    write_text(tmp_path / "pois/packed.csv.gz", "kind;lon;lat\nSKIPPED;0;0\n")
    catalog = load_catalog(spark, str(tmp_path), ["osm", "pois"])
    assert set(map(tuple, catalog["osm"].collect())) == {
        ("SHOP", 1, 2),
        ("", 3, 4),
        ("BANK", None, 6),
        (None, 7, 8),
    }
    assert list(map(tuple, catalog["pois"].collect())) == [("metro", 1, 2)]
    with pytest.raises(FileNotFoundError, match="'assets'"):
        load_catalog(spark, str(tmp_path))


@pytest.fixture
def delivery(tmp_path):
    for i in range(12):
        header = "CODE;lng" if i % 3 else "lng;code"
        write_text(tmp_path / f"osm/{i}.csv.gz", f"{header}\n{i};{i}\n")
    write_text(tmp_path / "osm/empty.csv.gz", "")
    return str(tmp_path)


def test_manifest_is_complete_under_concurrency_with_shuffle_cleanup(spark, delivery):
    with settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": True}
    ):
        results = map_concurrently(
            spark, lambda _: build_catalog_manifest(spark, delivery).headers(), range(8)
        )
    assert results == [results[0]] * 8 and list(results[0]) == ["osm"]
    assert (
        sorted(results[0]["osm"].values())
        == [("code", "lng")] * 8 + [("lng", "code")] * 4
    )
    sizes = {
        row.path.rpartition("/")[2]: row.n_bytes
        for row in build_catalog_manifest(spark, delivery).table.collect()
    }
    assert sizes == {
        path.name: path.stat().st_size for path in Path(delivery, "osm").iterdir()
    }


def test_incomplete_manifest_fails_the_load(spark, delivery, monkeypatch):
    full_manifest = build_catalog_manifest(spark, delivery)
    with pytest.raises(
        manifest.IncompleteManifestError,
        match="13 files were listed, but the manifest has 12",
    ):
        manifest.Manifest(
            full_manifest.table.filter("path NOT LIKE '%/7.csv.gz'"),
            full_manifest.n_files,
        ).headers()
    monkeypatch.setattr(
        manifest,
        "stage",
        lambda df: scratch.stage(df.filter("path NOT LIKE '%/7.csv.gz'")),
    )
    with pytest.raises(manifest.IncompleteManifestError):
        load_catalog(spark, delivery, ["osm"])


def test_lean_scratch_codec_does_not_leak_to_other_threads_or_session(spark):
    def get_codec(use_lean: bool) -> str:
        with scratch.lean_scratch() if use_lean else nullcontext():
            return scratch.materialize(spark.range(5)).inputFiles()[0].split(".")[-2]

    conf_before = spark.conf.getAll
    assert (
        map_concurrently(spark, get_codec, [True, False] * 4) == ["zstd", "snappy"] * 4
    )
    assert spark.conf.getAll == conf_before


def test_extracts_without_row_ids_are_numbered_in_file_order(spark, tmp_path):
    write_text(tmp_path / "assets/2.csv.gz", "QUARTER;ASSETID\n201806;c\n201806;a\n")
    write_text(tmp_path / "assets/1.csv.gz", "ASSETID;QUARTER\nz;201803\n")
    listings = load_catalog(
        spark, str(tmp_path), ["assets"], {"quarter": "period_ym"}, number_rows=True
    )["assets"]
    assert sorted(row[:3] for row in listings.collect()) == [
        (1, "z", 201803),
        (2, "c", 201806),
        (3, "a", 201806),
    ]


def test_decodes_only_the_named_member_of_each_archive(spark, tmp_path):
    header = "COD_NDP;VIA_PAR;VIA_CLASE;VIA_NOMBRE;NUMERO;DISTRITO;BARRIO;LATITUD;LONGITUD\r\n"
    bodies = [
        '1;DE;AUTOVÍA;" Ñ; ""x""\ny ";7;2;3.0;"40°25\'1"" N";""\r\n',
        "2;;NA;null;;;;;\r\n",
        "",
    ]
    for i, body in enumerate(bodies):
        with zipfile.ZipFile(
            tmp_path / f"part {i}.zip", "w", zipfile.ZIP_DEFLATED
        ) as archive:
            archive.writestr("other.csv", header + "9;;;;;;;;")
            archive.writestr(REGISTER_MEMBER, (header + body).encode("latin-1"))
    assert sorted(
        map(tuple, read_address_archives(spark, str(tmp_path)).collect())
    ) == [
        (1, "AUTOVÍA", ' Ñ; "x"\ny ', 7, 2, 3.0, "40°25'1\" N", None),
        (2, "NA", "null", None, None, None, None, None),
    ]
    with pytest.raises(FileNotFoundError, match="lack the member absent.csv"):
        read_address_archives(spark, str(tmp_path), "absent.csv")


def test_interrupted_write_keeps_previous_version_published(spark, tmp_path):
    def write_then_fail(path: str) -> None:
        spark.range(2).write.parquet(path)
        raise InterruptedError

    publish_table(spark.range(1), str(tmp_path))
    with pytest.raises(InterruptedError):
        publish(spark, str(tmp_path), write_then_fail)
    assert read_published(spark, str(tmp_path)).count() == 1
    publish_table(spark.range(3), str(tmp_path))
    assert read_published(spark, str(tmp_path)).count() == 3


def test_partitions_support_arbitrary_names_and_different_schemas(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path))
    table.put("a/b: *", create_small_table(spark, [(1,)], "x int"))
    table.put("..", create_small_table(spark, [(3, 2)], "y int, x int"))
    table.put("a/b: *", create_small_table(spark, [(4,)], "x int"))
    assert {(row.x, row.y) for row in table.read().collect()} == {(2, 3), (4, None)}


def test_read_returns_latest_upsert_before_and_after_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    assert not table.exists()
    for rows in ([("a", 1), ("b", 1)], [], [("b", None), ("c", 2)]):
        table.upsert(create_small_table(spark, rows, "key string, value int"))
    assert dict(table.read().collect()) == {"a": 1, "b": None, "c": 2}
    table.compact()
    table.upsert(create_small_table(spark, [("a", 3)], "key string, value int"))
    assert len(table.live_versions()) == 2
    assert dict(table.read().collect()) == {"a": 3, "b": None, "c": 2}


def test_scratch_tables_use_checkpoint_dir_and_cleanup_preserves_the_dir(
    spark, monkeypatch
):
    monkeypatch.setattr(scratch, "_made_here", set())
    scratch_file = scratch.materialize(spark.range(3)).inputFiles()[0]
    checkpoint_dir = (
        spark.conf.get(scratch.CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in scratch_file
    scratch.clear_scratch(spark)
    assert files.exists(spark, checkpoint_dir) and not files.exists(spark, scratch_file)


def test_discard_deletes_only_its_own_staged_table(spark, tmp_path):
    superseded, current = (scratch.stage(spark.range(n)) for n in (2, 3))
    superseded.discard()
    scratch.StagedTable(current.table, current.rows, path=str(tmp_path)).discard()
    assert not files.exists(spark, superseded.path)
    assert current.table.count() == 3 and tmp_path.exists()
