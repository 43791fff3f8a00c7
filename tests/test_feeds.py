"""Feed parsing against a brute-force pandas reading of the same messages."""

from __future__ import annotations

import os
import re

import pandas as pd
import pytest

from agrispark.plans import feeds, streams
from agrispark.schemas import FARM_FIELDS, SOIL_FIELDS

DEC = re.compile(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*")
INT = re.compile(r"\s*([+-]?\d+)(\.\d*)?\s*")


def _lines(data_dir, table):
    pdf = pd.read_parquet(os.path.join(data_dir, f"{table}.parquet"))
    out = []
    for msg_id, ts, part, off, value in zip(pdf.msg_id, pdf.msg_ts, pdf.kafka_partition, pdf.kafka_offset,
                                            pdf.value):
        for pos, line in enumerate(bytes(value).decode("utf-8", errors="replace").split("\n")):
            out.append((msg_id, ts, part, off, pos, line[:-1] if line.endswith("\r") else line))
    return out


def _typed(text, kind):
    if text is None:
        return None
    if kind == "string":
        return text
    if kind == "decimal_comma":
        text = text.replace(",", ".")
    if kind in ("double", "decimal_comma"):
        return float(text) if DEC.fullmatch(text) else None
    m = INT.fullmatch(text)
    if not m:
        return None
    v = int(m.group(1))
    return v if -2**31 <= v < 2**31 else None


def _parse(line, fields, sep):
    parts = line.split(sep)
    return tuple(_typed(parts[i] if i < len(parts) else None, kind) for i, (_, kind) in enumerate(fields))


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_farm_lines_and_rejects(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    lines = _lines(data_dir, "farm_feed")
    expected = {(m, p): _parse(line, FARM_FIELDS, ",") for m, _, _, _, p, line in lines}
    got = {(r[0], r[1]): tuple(r[2:]) for r in feeds.parse_farm_lines(spark, data_dir).collect()}
    assert got == expected
    rejects = {(m, p) for (m, p), f in expected.items()
               if f[0] is not None and re.fullmatch(r"F[0-9]+", f[0]) and (f[1] is None or f[8] is None)}
    got_rejects = {(r["msg_id"], r["line_pos"]) for r in feeds.farm_ingest_rejects(spark, data_dir).collect()}
    assert got_rejects == rejects


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_soil_lines_and_null_audit(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = {(m, p): _parse(line, SOIL_FIELDS, ";") for m, _, _, _, p, line in _lines(data_dir, "soil_feed")}
    got = {(r[0], r[1]): tuple(r[2:]) for r in feeds.parse_soil_lines(spark, data_dir).collect()}
    assert got == expected
    audit = {k for k, f in expected.items() if any(v is None for v in f)}
    assert {(r[0], r[1]) for r in feeds.soil_null_audit(spark, data_dir).collect()} == audit


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_keyed_table_from_feed_is_last_line_per_key(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = []
    for m, ts, part, off, pos, line in _lines(data_dir, "farm_feed"):
        f = _parse(line, FARM_FIELDS, ",")
        if f[0] is not None and re.fullmatch(r"F[0-9]+", f[0]) and f[1] is not None and f[8] is not None:
            rows.append(((ts, part, off, pos), f))
    latest = {}
    for order, f in sorted(rows, key=lambda r: r[0]):
        latest[(f[0], f[1], f[8])] = f
    batch = {(r["farm_id"], r["crop_type"], r["season"]): tuple(r)
             for r in feeds.farm_keyed_from_feed(feeds.read_table(spark, data_dir, "farm_feed")).collect()}
    assert batch == latest
    streamed = {(r["farm_id"], r["crop_type"], r["season"]): tuple(r)
                for r in streams.ingest_farm_stream(spark, data_dir).collect()}
    assert streamed == latest
    means = {}
    for f in latest.values():
        if f[7] is not None and f[4] is not None and f[4] == f[4]:
            means.setdefault(f[1], {}).setdefault(f[7], []).append(f[4])
    top = {}
    for crop, soils in means.items():
        best = sorted(((-sum(v) / len(v), s) for s, v in soils.items()), key=lambda t: (t[0], t[1].encode()))[0]
        top[crop] = (best[1], -best[0])
    got = {r["crop_type"]: (r["soil_type"], r["mean_fertilizer"])
           for r in feeds.top_soil_by_fertilizer_from_feed(spark, data_dir).collect()}
    assert got.keys() == top.keys()
    for crop, (soil, mean) in top.items():
        assert got[crop][0] == soil
        assert abs(got[crop][1] - mean) <= 1e-9 * max(1.0, abs(mean))


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_climate_band_summary(spark, request, folder):
    from agrispark.schemas import CLIMATE_BANDS, CLIMATE_FIELDS
    data_dir = request.getfixturevalue(folder)
    acc = {}
    for *_, line in _lines(data_dir, "climate_feed"):
        f = _parse(line, CLIMATE_FIELDS, ";")
        # Soil lines stray into this feed; only a climate line has a latitude band in third place.
        if f[0] is None or f[1] is None or f[2] is None or f[2].strip(" ")[-1:] not in ("N", "S"):
            continue
        for band, v in zip(CLIMATE_BANDS, f[3:]):
            if v is not None:
                acc.setdefault((f[2], band), []).append(v)
    got = {(r["lat"], r["band"]): r for r in feeds.climate_band_summary(spark, data_dir).collect()}
    assert got.keys() == acc.keys()
    for key, vals in acc.items():
        r = got[key]
        assert r["count"] == len(vals) and r["min"] == min(vals) and r["max"] == max(vals)
        assert abs(r["mean"] - sum(vals) / len(vals)) <= 1e-9 * max(1.0, abs(r["mean"]))


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_farm_feed_replays(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    pdf = pd.read_parquet(os.path.join(data_dir, "farm_feed.parquet"))
    pdf["value"] = pdf["value"].map(bytes)
    pdf = pdf.sort_values(["msg_ts", "kafka_partition", "kafka_offset"])
    first = {}
    expected = set()
    for row in pdf.itertuples():
        if row.value in first:
            expected.add((row.msg_id, first[row.value]))
        else:
            first[row.value] = row.msg_id
    got = {(r["msg_id"], r["replays_msg_id"]) for r in feeds.farm_feed_replays(spark, data_dir).collect()}
    assert got == expected
