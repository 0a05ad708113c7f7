"""Per-image helpers for the thumbnail job: PNG decoding, shrinking, encoding.

These run inside Spark tasks on one file's bytes at a time; Spark partitions
the files and moves them in Arrow batches. Only zlib and NumPy are used: the
image is decompressed in one call, scanline filters are undone row by row
with vectorised operations, and shrinking is a box average via
``np.add.reduceat``.
"""

from __future__ import annotations

import struct
import zlib
from typing import NamedTuple

import numpy as np

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
# Samples per pixel for each PNG colour type.
_CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
# Bit depths the PNG specification allows for each colour type.
_DEPTHS = {0: (1, 2, 4, 8, 16), 2: (8, 16), 3: (1, 2, 4, 8), 4: (8, 16), 6: (8, 16)}
# Adam7 passes as (x offset, y offset, x step, y step).
_ADAM7 = ((0, 0, 8, 8), (4, 0, 8, 8), (0, 4, 4, 8), (2, 0, 4, 4), (0, 2, 2, 4), (1, 0, 2, 2), (0, 1, 1, 2))


class ImageDecodeError(ValueError):
    """The bytes are not a complete, well-formed PNG image."""


def _chunks(data: bytes):
    pos = len(PNG_SIGNATURE)
    while pos + 8 <= len(data):
        length = int.from_bytes(data[pos:pos + 4], "big")
        kind = data[pos + 4:pos + 8]
        body = data[pos + 8:pos + 8 + length]
        crc = data[pos + 8 + length:pos + 12 + length]
        if len(body) != length or len(crc) != 4:
            raise ImageDecodeError("truncated chunk")
        if zlib.crc32(kind + body) != int.from_bytes(crc, "big"):
            raise ImageDecodeError(f"bad checksum in {kind!r}")
        yield kind, body
        pos += 12 + length


def _unfilter(raw: bytes, offset: int, width: int, height: int, bits: int) -> tuple[np.ndarray, int]:
    stride = (width * bits + 7) // 8
    bpp = max(1, bits // 8)
    need = height * (stride + 1)
    if len(raw) - offset < need:
        raise ImageDecodeError("image data too short")
    block = np.frombuffer(raw, np.uint8, count=need, offset=offset).reshape(height, stride + 1)
    kinds = block[:, 0]
    rows = block[:, 1:].copy()
    if (kinds > 4).any():
        raise ImageDecodeError("unknown scanline filter")
    if kinds.any():
        prev = np.zeros(stride, np.uint8)
        for top in range(0, height, _FILTER_ROWS):
            part = slice(top, top + _FILTER_ROWS)
            undo = _undo_by_diagonals if (kinds[part] > 2).any() else _undo_by_rows
            undo(rows[part], kinds[part], prev, bpp)
            prev = rows[part][-1]
    return rows, offset + need


# Rows whose filters are undone together.
_FILTER_ROWS = 512


def _undo_by_rows(rows: np.ndarray, kinds: np.ndarray, prev: np.ndarray, bpp: int) -> None:
    """Undoes the filters that add the pixel to the left (1) or above (2), in place."""
    for row, kind in zip(rows, kinds):
        if kind == 1:
            row[:] = np.cumsum(row.reshape(-1, bpp), axis=0, dtype=np.uint8).reshape(-1)
        elif kind == 2:
            row += prev
        prev = row


def _undo_by_diagonals(rows: np.ndarray, kinds: np.ndarray, prev: np.ndarray, bpp: int) -> None:
    """Undoes all filters in place, one diagonal of pixels at a time.

    A pixel needs its neighbours to the left, above and above left, which lie
    on the two diagonals before its own, so all rows advance together.
    """
    height, width = rows.shape[0], rows.shape[1] // bpp
    framed = np.zeros((height + 1, width + 1, bpp), np.int16)
    framed[0, 1:] = prev.reshape(width, bpp)
    framed[1:, 1:] = rows.reshape(height, width, bpp)
    pixels = framed.reshape(-1, bpp)
    kinds = kinds.reshape(-1, 1)
    for diagonal in range(2, height + width + 1):
        first, last = max(1, diagonal - width), min(height, diagonal - 1)
        # Neighbours on a diagonal are ``width`` apart in memory.
        start, span = first * width + diagonal, (last - first) * width + 1
        here, left, above, corner = (pixels[at:at + span:width] for at in
                                     (start, start - 1, start - width - 1, start - width - 2))
        kind = kinds[first - 1:last]
        by_left, by_above = np.abs(above - corner), np.abs(left - corner)
        by_corner = np.abs(left + above - 2 * corner)
        nearest = np.where((by_left <= by_above) & (by_left <= by_corner), left,
                           np.where(by_above <= by_corner, above, corner))
        here += np.choose(kind, (np.int16(0), left, above, (left + above) >> 1, nearest))
        here &= 0xFF
    rows[:] = framed[1:, 1:].reshape(rows.shape)


def _samples(rows: np.ndarray, width: int, depth: int, channels: int) -> np.ndarray:
    height = rows.shape[0]
    if depth == 8:
        return rows.reshape(height, width, channels)
    if depth == 16:
        return rows.reshape(height, width * channels, 2)[:, :, 0].reshape(height, width, channels)
    if depth == 1:
        return np.unpackbits(rows, axis=1)[:, :width].reshape(height, width, 1)
    shifts = np.arange(8 - depth, -1, -depth, dtype=np.uint8)
    unpacked = (rows[:, :, None] >> shifts) & ((1 << depth) - 1)
    return unpacked.reshape(height, -1)[:, :width].reshape(height, width, 1)


class Decoded(NamedTuple):
    """Decoded samples: (h, w, c) uint8, or (h, w, 1) palette indices with ``palette``."""
    samples: np.ndarray
    palette: np.ndarray | None

    @property
    def width(self) -> int:
        return self.samples.shape[1]

    @property
    def height(self) -> int:
        return self.samples.shape[0]

    def rgb(self) -> np.ndarray:
        """The pixels, with palette indices looked up."""
        return self.palette.take(self.samples[:, :, 0], axis=0) if self.palette is not None else self.samples


def decode_png(data: bytes) -> Decoded:
    """The samples of a PNG; 16-bit samples keep their high byte.

    Palette images keep their indices, so that shrinking works on one byte
    per pixel. Raises ImageDecodeError for anything that is not a complete
    image.
    """
    if not data or not data.startswith(PNG_SIGNATURE):
        raise ImageDecodeError("missing PNG signature")
    header = palette = None
    parts: list[bytes] = []
    ended = False
    for kind, body in _chunks(data):
        if kind == b"IHDR":
            if len(body) != 13:
                raise ImageDecodeError("bad header")
            header = struct.unpack(">IIBBBBB", body)
        elif kind == b"PLTE":
            if len(body) % 3:
                raise ImageDecodeError("bad palette")
            palette = np.frombuffer(body, np.uint8).reshape(-1, 3)
        elif kind == b"IDAT":
            parts.append(body)
        elif kind == b"IEND":
            ended = True
            break
    if header is None or not parts or not ended:
        raise ImageDecodeError("incomplete PNG")
    width, height, depth, color, compression, filtering, interlace = header
    if width == 0 or height == 0 or color not in _CHANNELS or depth not in _DEPTHS[color] \
            or compression != 0 or filtering != 0 or interlace not in (0, 1):
        raise ImageDecodeError("unsupported header")
    if color == 3 and palette is None:
        raise ImageDecodeError("palette missing")
    inflater = zlib.decompressobj()
    try:
        raw = inflater.decompress(b"".join(parts))
    except zlib.error as exc:
        raise ImageDecodeError(f"corrupt image data: {exc}") from exc
    if not inflater.eof:
        raise ImageDecodeError("image data ends early")
    channels = _CHANNELS[color]
    bits = channels * depth
    if interlace == 0:
        rows, _ = _unfilter(raw, 0, width, height, bits)
        samples = _samples(rows, width, depth, channels)
    else:
        samples = np.zeros((height, width, channels), np.uint8)
        offset = 0
        for x0, y0, dx, dy in _ADAM7:
            pw, ph = (width - x0 + dx - 1) // dx, (height - y0 + dy - 1) // dy
            if pw <= 0 or ph <= 0:
                continue
            rows, offset = _unfilter(raw, offset, pw, ph, bits)
            samples[y0::dy, x0::dx] = _samples(rows, pw, depth, channels)
    if color == 3:
        index = samples[:, :, 0]
        if int(index.max()) >= len(palette):
            raise ImageDecodeError("palette index out of range")
        return Decoded(samples, palette)
    if depth < 8:
        samples = (samples.astype(np.uint16) * 255 // ((1 << depth) - 1)).astype(np.uint8)
    return Decoded(samples, None)


def thumbnail_size(width: int, height: int, box: tuple[int, int] = (400, 400)) -> tuple[int, int]:
    """The size that fits ``box``, keeping the aspect ratio and never enlarging.

    The side that the box leaves free is rounded to whichever neighbour keeps
    width / height closer (down on a tie), and is at least 1. Fractions are
    compared by cross-multiplication, so no rounding error decides.
    """
    most_width, most_height = box
    if width <= most_width and height <= most_height:
        return width, height
    if width * most_height > height * most_width:
        low = most_width * height // width
        up = 2 * width * low * (low + 1) < most_width * height * (2 * low + 1)
        return most_width, max(low + up, 1)
    low = most_height * width // height
    up = 2 * most_height * width > height * (2 * low + 1)
    return max(low + up, 1), most_height


def _box_sums(a: np.ndarray, width: int, height: int) -> np.ndarray:
    """Sums of an (h, w, c) array over height x width boxes that together cover all of it."""
    rows, columns = (np.arange(n) * size // n for n, size in ((height, a.shape[0]), (width, a.shape[1])))
    return np.add.reduceat(np.add.reduceat(a, rows, axis=0, dtype=np.uint32), columns, axis=1, dtype=np.int64)


def _box_areas(image: Decoded, width: int, height: int) -> np.ndarray:
    """The number of pixels in each of those boxes, as a (height, width, 1) array."""
    sides = [np.diff(np.arange(n + 1) * size // n) for n, size in ((height, image.height), (width, image.width))]
    return (sides[0][:, None] * sides[1])[:, :, None]


def _shrunk_by_palette(image: Decoded, width: int, height: int) -> Decoded:
    """A palette image shrunk without building its pixels.

    Boxes of one colour keep its index. In the others, mostly along edges, the
    share of each colour weights its palette entry; the last colour's share is
    what the others leave. Their colours are added to the palette if they fit.
    """
    index, palette = image.samples, image.palette
    first, last = int(index.min()), int(index.max())
    small = np.full((height, width), last, np.uint8)
    shares = [_box_sums((index == colour).view(np.uint8), width, height)[:, :, 0] for colour in range(first, last)]
    if not shares:
        return Decoded(small[:, :, None], palette)
    area = _box_areas(image, width, height)[:, :, 0]
    mixed = sum(shares) > 0
    for colour, share in enumerate(shares, first):
        whole = share == area
        small[whole] = colour
        mixed &= ~whole
    area, shares = area[mixed][:, None], [share[mixed][:, None] for share in shares]
    total = (area - sum(shares)) * palette[last].astype(np.float64)
    for colour, share in enumerate(shares, first):
        total += share * palette[colour].astype(np.float64)
    blends = np.rint(total / area).astype(np.uint8)
    codes, which = np.unique(blends @ np.array([1 << 16, 1 << 8, 1]), return_inverse=True)
    if len(palette) + len(codes) > 256:
        pixels = Decoded(small[:, :, None], palette).rgb()
        pixels[mixed] = blends
        return Decoded(pixels, None)
    small[mixed] = len(palette) + which
    added = np.stack([codes >> 16, codes >> 8 & 255, codes & 255], axis=1).astype(np.uint8)
    return Decoded(small[:, :, None], np.concatenate([palette, added]))


def shrink(image: Decoded, width: int, height: int, palette_limit: int = 16) -> Decoded:
    """The image shrunk to the given size by averaging boxes of pixels.

    An image that has the size already is returned as it is. Small palettes
    are averaged in index space, so the full-size colour image is never built.
    """
    if (image.width, image.height) == (width, height):
        return image
    if image.palette is not None and len(image.palette) <= palette_limit:
        return _shrunk_by_palette(image, width, height)
    area = _box_areas(image, width, height)
    return Decoded(((_box_sums(image.rgb(), width, height) + area // 2) // area).astype(np.uint8), None)


def thumbnail_pixels(image: Decoded, width: int, height: int, palette_limit: int = 16) -> np.ndarray:
    """The pixels of the image shrunk to (height, width)."""
    return shrink(image, width, height, palette_limit).rgb()


def encode_png(pixels: np.ndarray, palette: np.ndarray | None = None) -> bytes:
    """An 8-bit PNG of an (h, w, c) array with 1 to 4 channels, or of (h, w, 1) indices into ``palette``.

    It is compressed at the fastest level: a photo's file grows by about a tenth and takes a third of the time.
    """
    h, w, c = pixels.shape
    color = 3 if palette is not None else {1: 0, 2: 4, 3: 2, 4: 6}[c]
    scanlines = np.zeros((h, 1 + w * c), np.uint8)
    scanlines[:, 1:] = pixels.reshape(h, w * c)

    def chunk(kind: bytes, body: bytes) -> bytes:
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))

    header = struct.pack(">IIBBBBB", w, h, 8, color, 0, 0, 0)
    colours = b"" if palette is None else chunk(b"PLTE", palette.tobytes())
    return PNG_SIGNATURE + chunk(b"IHDR", header) + colours + \
        chunk(b"IDAT", zlib.compress(scanlines, 1)) + chunk(b"IEND", b"")


from benthica.functions.tasks import ship_with_tasks

ship_with_tasks(__name__)
