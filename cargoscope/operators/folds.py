"""Sequential per-key folds run inside Spark tasks over key-sorted partitions.

Used only where a row's outcome depends on the outcomes of the rows before it
for the same key, which no set-based operator expresses. Input arrives sorted
by key and order columns, so state is one key's worth and streams across
Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd


def transfer_map(expected: list) -> dict[int, int]:
    """Leaving version for each entering version a run of revisions can change.

    One reverse pass: entering at a revision with version v, the revision
    applies exactly when v equals its expected version, so only that entry
    changes (to wherever v + 1 leads from the next revision on). A version
    not in the map passes through unchanged.
    """
    leads: dict[int, int] = {}
    for e in reversed(expected):
        if not pd.isna(e):
            e = int(e)
            leads[e] = leads.get(e + 1, e + 1)
    return leads


def edge_transfer_maps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Transfer maps of the first and the last client run of one sorted partition.

    Only those runs can continue a client from the previous partition or into
    the next one. Each run holds at most one partition's expected versions.
    """
    first_client, first_run, current, run = None, None, None, []
    part = None
    for b in batches:
        if len(b) == 0:
            continue
        part = int(b["_range"].iloc[0])
        for cid, e in zip(b["client_id"], b["expected_version"]):
            if run and cid != current:
                if first_run is None:
                    first_client, first_run = current, run
                run = []
            current = cid
            run.append(e)
    runs = [] if part is None else [(current, run)] + ([(first_client, first_run)] if first_run is not None else [])
    rows = [(cid, part, v_in, v_out) for cid, r in runs if not pd.isna(cid) for v_in, v_out in transfer_map(r).items()]
    yield pd.DataFrame(rows, columns=["client_id", "_range", "v_in", "v_out"]).astype(
        {"client_id": "int64", "_range": "int32", "v_in": "int64", "v_out": "int64"}
    )


def optimistic_fold(entering: dict[tuple[int, int], int]):
    """A fold over revisions sorted by (client, changed_at, revision_id) in range partitions.

    A client's run in a partition starts from its stored version, or, if the
    client began in an earlier partition, from `entering[(client, partition)]`.
    """

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client, version = None, None
        for b in batches:
            out_before, out_after, outcome = [], [], []
            for cid, part, stored, expected in zip(b["client_id"], b["_range"], b["_stored"], b["expected_version"]):
                if cid != client or client is None:
                    client = cid
                    version = None if pd.isna(stored) else entering.get((int(cid), int(part)), int(stored))
                if version is None:
                    outcome.append("unknown_client")
                    out_before.append(None)
                    out_after.append(None)
                elif not pd.isna(expected) and int(expected) == version:
                    outcome.append("applied")
                    out_before.append(version)
                    version += 1
                    out_after.append(version)
                else:
                    outcome.append("conflict")
                    out_before.append(version)
                    out_after.append(version)
            yield pd.DataFrame(
                {
                    "revision_id": b["revision_id"],
                    "client_id": b["client_id"],
                    "outcome": outcome,
                    "version_before": pd.array(out_before, dtype="Int32"),
                    "version_after": pd.array(out_after, dtype="Int32"),
                }
            )

    return fold
