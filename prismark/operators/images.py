"""Image tables: validation, channel stacking, flips, affine augmentation,
pooling features and convolution features.

Images are stored as flat row-major float arrays. Index arithmetic (stacking,
flips, rotations, zooms, block pooling) is written with Spark's higher-order
array functions so it runs in the JVM next to the scan. Only the convolution
stack, which is a dense numeric kernel, runs as numpy inside Arrow batches via
``mapInPandas``; Spark still partitions the images across tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prismark.functions.columns import col


def valid_band(c: str | Column, size: int) -> Column:
    """True when the array holds exactly ``size`` non-null values."""
    a = col(c)
    return a.isNotNull() & (F.size(a) == size) & F.forall(a, lambda x: x.isNotNull())


def stack_channels(a: str | Column, b: str | Column) -> Column:
    """Channel-last interleave of two bands and their mean: [a0, b0, m0, a1, b1, m1, ...]."""
    return F.flatten(F.zip_with(col(a), col(b), lambda x, y: F.array(x, y, ((x + y) / 2).cast("float"))))


def flip(band: str | Column, side: int, hflip: Column, vflip: Column) -> Column:
    """Flip a side x side row-major band: hflip maps (r, c) to (r, side-1-c) and
    vflip maps (r, c) to (side-1-r, c)."""
    last = side - 1

    def src(i):
        r = F.floor(i / side).cast("int")
        c = (i % side).cast("int")
        rr = F.when(vflip, F.lit(last) - r).otherwise(r)
        cc = F.when(hflip, F.lit(last) - c).otherwise(c)
        return rr * side + cc

    b = col(band)
    return F.transform(F.sequence(F.lit(0), F.lit(side * side - 1)), lambda i: F.get(b, src(i)))


def rotate_zoom(band: str | Column, side: int, degrees: Column, zoom: Column) -> Column:
    """Rotate a square band by ``degrees`` about its centre and scale it by
    ``zoom`` (> 1 enlarges), sampling the source with bilinear interpolation
    and clamping coordinates at the border (nearest fill)."""
    b = col(band)
    centre = (side - 1) / 2.0
    theta = degrees * F.lit(math.pi / 180.0)
    cos_t, sin_t = F.cos(theta), F.sin(theta)

    def at(r, c):
        rr = F.least(F.greatest(r, F.lit(0)), F.lit(side - 1)).cast("int")
        cc = F.least(F.greatest(c, F.lit(0)), F.lit(side - 1)).cast("int")
        return F.get(b, rr * side + cc)

    def sample(i):
        y = F.floor(i / side) - F.lit(centre)
        x = (i % side) - F.lit(centre)
        # inverse map: output pixel -> source pixel
        sx = (cos_t * x + sin_t * y) / zoom + F.lit(centre)
        sy = (-sin_t * x + cos_t * y) / zoom + F.lit(centre)
        x0, y0 = F.floor(sx), F.floor(sy)
        fx, fy = sx - x0, sy - y0
        top = at(y0, x0) * (1 - fx) + at(y0, x0 + 1) * fx
        bottom = at(y0 + 1, x0) * (1 - fx) + at(y0 + 1, x0 + 1) * fx
        return (top * (1 - fy) + bottom * fy).cast("float")

    return F.transform(F.sequence(F.lit(0), F.lit(side * side - 1)), sample)


def block_pool(band: str | Column, side: int, block: int, how: str = "max") -> Column:
    """Pool a square band over non-overlapping block x block tiles (the last
    tile of a row or column may be smaller). Returns ceil(side/block)^2 values."""
    b = col(band)
    tiles = math.ceil(side / block)
    agg = F.array_max if how == "max" else None

    def tile(t):
        tr = F.floor(t / tiles).cast("int")
        tc = (t % tiles).cast("int")
        rows = F.sequence(tr * block, F.least(tr * block + block - 1, F.lit(side - 1)))
        cols = F.sequence(tc * block, F.least(tc * block + block - 1, F.lit(side - 1)))
        vals = F.flatten(F.transform(rows, lambda r: F.transform(cols, lambda c: F.get(b, r * side + c))))
        if agg is not None:
            return agg(vals)
        return F.aggregate(vals, F.lit(0.0), lambda acc, v: acc + v) / F.size(vals)

    return F.transform(F.sequence(F.lit(0), F.lit(tiles * tiles - 1)), tile)


def band_summary(band: str | Column, prefix: str) -> list[Column]:
    """Whole-image statistics of one band: mean, std, min and max (one pass each
    over the array)."""
    b = col(band)
    n = F.size(b)
    mean = F.aggregate(b, F.lit(0.0), lambda acc, v: acc + v) / n
    sq = F.aggregate(b, F.lit(0.0), lambda acc, v: acc + v * v) / n
    std = F.sqrt(F.greatest(sq - mean * mean, F.lit(0.0)))
    return [mean.alias(f"{prefix}_mean"), std.alias(f"{prefix}_std"), F.array_min(b).cast("double").alias(f"{prefix}_min"),
            F.array_max(b).cast("double").alias(f"{prefix}_max")]


# ---------------------------------------------------------------- convolution features
# Fixed 3x3 kernels of the frozen convolution layer: horizontal and vertical
# Sobel edges, a Laplacian and a box blur.
CONV_KERNELS = np.array([
    [[-1, 0, 1], [-2, 0, 2], [-1, 0, 1]],
    [[-1, -2, -1], [0, 0, 0], [1, 2, 1]],
    [[0, 1, 0], [1, -4, 1], [0, 1, 0]],
    [[1, 1, 1], [1, 1, 1], [1, 1, 1]],
], dtype=np.float32) / np.array([4, 4, 4, 9], dtype=np.float32)[:, None, None]


def conv_relu_pool(images: np.ndarray, kernels: np.ndarray = CONV_KERNELS, pool: int = 2) -> np.ndarray:
    """Valid 3x3 convolution with each kernel, ReLU, then pool x pool max-pooling.

    images: (n, h, w) float32. Returns (n, k, h', w')."""
    n, h, w = images.shape
    k = kernels.shape[0]
    win = np.lib.stride_tricks.sliding_window_view(images, (3, 3), axis=(1, 2))  # (n, h-2, w-2, 3, 3)
    maps = np.maximum(np.einsum("nijab,kab->nkij", win, kernels, optimize=True), 0.0)
    hh, ww = (h - 2) // pool * pool, (w - 2) // pool * pool
    maps = maps[:, :, :hh, :ww].reshape(n, k, hh // pool, pool, ww // pool, pool)
    return maps.max(axis=(3, 5))


def conv_feature_frame(df: DataFrame, key: str, image: str, side: int, extra: Sequence[str] = ()) -> DataFrame:
    """Two conv-ReLU-pool layers over each image (first layer: the fixed kernels;
    second: the same kernels applied to the channel mean), then global max and
    mean pooling of every map plus the flattened second-layer maps.

    Runs numpy on Arrow batches inside each task; output ``features`` is an
    array<float>."""
    extra = list(extra)

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            imgs = np.stack([np.asarray(v, dtype=np.float32) for v in pdf[image]]).reshape(-1, side, side)
            l1 = conv_relu_pool(imgs)  # (n, 4, a, a)
            l2 = conv_relu_pool(l1.mean(axis=1))  # (n, 4, b, b)
            feats = np.concatenate([
                l1.max(axis=(2, 3)), l1.mean(axis=(2, 3)), l2.max(axis=(2, 3)), l2.mean(axis=(2, 3)),
                l2.reshape(len(imgs), -1),
            ], axis=1).astype(np.float32)
            out = pdf[[key, *extra]].copy()
            out["features"] = list(feats)
            yield out

    fields = ", ".join(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in [key, *extra])
    inputs = [key, *extra] + ([image] if image not in extra else [])
    return df.select(*inputs).mapInPandas(run, f"{fields}, features array<float>")
