"""Streaming whole-file digests, run inside Spark tasks over sorted lines.

This module only needs the standard library and pandas, and it is shipped
to executors by value, so Python workers can run it without the package
being installed there.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import pandas as pd

DIGEST_SCHEMA = "file_name string, tamano_bytes bigint, hash_md5 string, hash_sha256 string, total_lineas_archivo bigint"
_COLUMNS = ["file_name", "tamano_bytes", "hash_md5", "hash_sha256", "total_lineas_archivo"]


def digest_sorted_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per-file byte size, MD5, SHA-256 and line count from sorted line batches.

    Rows arrive grouped by file and in line order. Each line counts with its LF; the lines that
    a batch holds of a file are fed to the running hashes together, so memory stays flat however
    large a file is.
    """
    current = None
    md5 = sha = None
    size = lines = 0
    done: list[tuple] = []
    for pdf in batches:
        raw = iter(pdf["line"].tolist())
        for name, rows in itertools.groupby(pdf["file_name"].tolist()):
            if name != current:
                if current is not None:
                    done.append((current, size, md5.hexdigest(), sha.hexdigest(), lines))
                current, md5, sha, size, lines = name, hashlib.md5(), hashlib.sha256(), 0, 0
            held = [next(raw) for _ in rows]
            data = b"\n".join([*held, b""])
            md5.update(data)
            sha.update(data)
            size += len(data)
            lines += len(held)
        if len(done) >= 1000:
            yield pd.DataFrame(done, columns=_COLUMNS)
            done = []
    if current is not None:
        done.append((current, size, md5.hexdigest(), sha.hexdigest(), lines))
    if done:
        yield pd.DataFrame(done, columns=_COLUMNS)
