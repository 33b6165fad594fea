"""Writes feed tables back out as a raw dated archive of tab-separated files."""

from __future__ import annotations

import os

import pandas as pd

from newsindex.sources.layouts import FeedLayout


def _text(value) -> str:
    if value is None or (isinstance(value, float) and pd.isna(value)) or value is pd.NA:
        return ""
    return str(value)


def write_archive(rows: pd.DataFrame, base_dir: str, layout: FeedLayout) -> str:
    """Write each row to the file its ``source_file`` names below ``base_dir``.

    Returns the archive root (``base_dir/<feed folder>``).
    """
    for source_file, group in rows.groupby("source_file", sort=False):
        path = os.path.join(base_dir, source_file)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "a", encoding="utf-8") as out:
            for rec in group.itertuples(index=False):
                values = [_text(getattr(rec, c)) for c in layout.columns]
                if layout.adaptive:
                    extra = getattr(rec, "extra_fields")
                    if extra is not None and len(extra):
                        values += [_text(v) for v in extra]
                out.write("\t".join(values) + "\n")
    return os.path.join(base_dir, layout.feed)
