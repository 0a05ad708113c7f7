"""The PNG decoder, thumbnail sizes and the incremental thumbnail job."""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from benthica.functions.images import (Decoded, ImageDecodeError, decode_png, encode_png, shrink, thumbnail_pixels,
                                       thumbnail_size)
from benthica.operators import assets


def _chunk(kind: bytes, body: bytes) -> bytes:
    return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))


def _paeth(a: int, b: int, c: int) -> int:
    p = a + b - c
    pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
    return a if pa <= pb and pa <= pc else (b if pb <= pc else c)


def filtered_png(pixels: np.ndarray, filters: list[int]) -> bytes:
    """An RGB PNG whose rows use the given scanline filters, encoded the slow, obvious way."""
    h, w, c = pixels.shape
    raw = bytearray()
    prev = [0] * (w * c)
    for y in range(h):
        row = [int(v) for v in pixels[y].reshape(-1)]
        kind = filters[y % len(filters)]
        out = []
        for i, v in enumerate(row):
            left = row[i - c] if i >= c else 0
            up, upleft = prev[i], (prev[i - c] if i >= c else 0)
            pred = [0, left, up, (left + up) // 2, _paeth(left, up, upleft)][kind]
            out.append((v - pred) % 256)
        raw += bytes([kind] + out)
        prev = row
    header = struct.pack(">IIBBBBB", w, h, 8, 2, 0, 0, 0)
    return b"\x89PNG\r\n\x1a\n" + _chunk(b"IHDR", header) + _chunk(b"IDAT", zlib.compress(bytes(raw))) + \
        _chunk(b"IEND", b"")


@settings(max_examples=20, deadline=None)
@given(st.integers(1, 9), st.integers(1, 9), st.lists(st.integers(0, 4), min_size=1, max_size=5), st.integers(0, 99))
def test_decoder_undoes_every_filter(w, h, filters, seed):
    pixels = np.random.default_rng(seed).integers(0, 256, (h, w, 3), dtype=np.uint8)
    assert np.array_equal(decode_png(filtered_png(pixels, filters)).rgb(), pixels)


def test_encode_then_decode_round_trip():
    pixels = np.random.default_rng(1).integers(0, 256, (7, 5, 4), dtype=np.uint8)
    assert np.array_equal(decode_png(encode_png(pixels)).rgb(), pixels)


@pytest.mark.parametrize("data", [b"", b"not a png", encode_png(np.zeros((4, 4, 3), np.uint8))[:-20]])
def test_broken_files_are_rejected(data):
    with pytest.raises(ImageDecodeError):
        decode_png(data)


@pytest.mark.parametrize("source, expected", [((800, 400), (400, 200)), ((100, 50), (100, 50)),
                                              ((4000, 3000), (400, 300)), ((3000, 4000), (300, 400)),
                                              ((401, 1), (400, 1)), ((1, 1000), (1, 400)),
                                              ((1000, 1000), (400, 400)), ((401, 3), (400, 3))])
def test_thumbnail_sizes(source, expected):
    assert thumbnail_size(*source) == expected


def test_shrink_keeps_colours():
    palette = np.array([[255, 0, 0], [0, 0, 255]], np.uint8)
    index = np.zeros((40, 80, 1), np.uint8)
    index[:, 40:] = 1
    image = decode_png(encode_png(palette[index[:, :, 0]]))
    small = thumbnail_pixels(image, 8, 4)
    assert small.shape == (4, 8, 3) and (small[:, 0] == [255, 0, 0]).all() and (small[:, -1] == [0, 0, 255]).all()


def photo_table(spark, sizes: dict[str, tuple[int, int] | None]):
    rows = []
    for name, size in sizes.items():
        content = b"\x89PNG\r\n\x1a\n broken" if size is None else encode_png(np.zeros((size[1], size[0], 3), np.uint8))
        rows.append((f"file:/media/images/{name}", None, len(content), content))
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint, content binary")


def test_thumbnail_job_is_incremental(spark, scratch):
    photos = photo_table(spark, {"a.png": (800, 400), "b.png": (100, 50), "c.png": None, "d.png": (10, 10)})
    index = spark.createDataFrame([("d.png",)], "file_name string")
    first = {r["file_name"]: (r["ok"], r["width"], r["height"]) for r in
             assets.make_thumbnails(spark, photos, index, f"{scratch}/store", f"{scratch}/run1").collect()}
    assert first == {"a.png": (True, 400, 200), "b.png": (True, 100, 50), "c.png": (False, None, None)}
    second = assets.make_thumbnails(spark, photos, index, f"{scratch}/store", f"{scratch}/run2").collect()
    assert [(r["file_name"], r["ok"]) for r in second] == [("c.png", False)]
    store = spark.read.parquet(f"{scratch}/store").collect()
    assert sorted(r["file_name"] for r in store) == ["a.png", "b.png"]
    assert all(decode_png(bytes(r["content"])).width == r["width"] for r in store)


def test_small_photos_share_tasks(spark):
    photos = photo_table(spark, {f"{i}.png": (2, 2) for i in range(600)})
    none = spark.createDataFrame([], "file_name string")
    assert assets.pending_photos(spark, photos, none).rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism


@pytest.mark.parametrize("with_palette", [False, True])
def test_thumbnail_covers_the_whole_photo(with_palette):
    index = np.zeros((480, 640, 1), np.uint8)
    index[:, 320:] = 1
    colours = np.array([[255, 0, 0], [0, 0, 255]], np.uint8)
    photo = Decoded(index, colours) if with_palette else Decoded(colours[index[:, :, 0]], None)
    small = thumbnail_pixels(photo, *thumbnail_size(640, 480))
    assert small.shape == (300, 400, 3)
    assert (small[:, :200] == colours[0]).all() and (small[:, 200:] == colours[1]).all()


def test_shrinking_averages_only_colours_that_occur():
    # the first and the last colour meet in the middle column; the one between them occurs nowhere
    index = np.zeros((3, 9, 1), np.uint8)
    index[:, 4:] = 2
    palette = np.array([[0, 30, 90], [255, 255, 255], [90, 0, 30]], np.uint8)
    small = thumbnail_pixels(Decoded(index, palette), 3, 1)
    assert small.tolist() == [[[0, 30, 90], [60, 10, 50], [90, 0, 30]]]


@pytest.mark.parametrize("colours, keeps_palette", [(2, True), (16, False)])
def test_shrunk_palette_photos_hold_the_mean_of_each_box(colours, keeps_palette):
    random = np.random.default_rng(5)
    palette = random.integers(0, 256, (colours, 3), dtype=np.uint8)
    photo = Decoded(random.integers(0, colours, (90, 120, 1), dtype=np.uint8), palette)
    small = shrink(photo, 40, 30)
    assert (small.palette is not None) == keeps_palette
    boxes = palette[photo.samples[:, :, 0]].reshape(30, 3, 40, 3, 3).astype(float)
    assert np.array_equal(small.rgb(), np.rint(boxes.sum(axis=(1, 3)) / 9))


@pytest.mark.parametrize("size", [(100, 50), (800, 400)])
def test_thumbnails_of_palette_photos_have_a_palette(spark, size):
    index = np.zeros((size[1], size[0], 1), np.uint8)
    index[:, size[0] // 3:] = 1
    colours = np.array([[250, 10, 0], [0, 20, 240]], np.uint8)
    photos = spark.createDataFrame([("a.png", encode_png(index, colours))], "file_name string, content binary")
    made = decode_png(bytes(assets.render_thumbnails(photos).first()["thumbnail"]))
    assert made.palette is not None
    assert (made.width, made.height) == thumbnail_size(*size)
    assert (made.rgb()[:, 0] == colours[0]).all() and (made.rgb()[:, -1] == colours[1]).all()
