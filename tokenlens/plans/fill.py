"""The fill job: raw chain tables in, the updated transfers table out.

One lazy plan selects an account's recent transfers of a token, enriches them and
upserts them by hash. The merged table is written to a fresh directory, so a failed
run leaves the previous table untouched and a rerun with the same inputs writes the
same rows.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tokenlens.functions.evm import ADDRESS_PATTERN
from tokenlens.operators import ingest
from tokenlens.operators.logs import decoded_for
from tokenlens.operators.stats import drop_unpriced


@dataclass(frozen=True)
class FillSettings:
    account: str
    token: str
    min_transactions: int

    @classmethod
    def checked(cls, account: str, token: str, min_transactions) -> "FillSettings":
        """Trimmed, lower-cased settings; raises ValueError for unusable ones."""
        a, t = (account or "").strip().lower(), (token or "").strip().lower()
        if not re.fullmatch(ADDRESS_PATTERN, a):
            raise ValueError(f"account is not a 0x address: {account!r}")
        if not re.fullmatch(ADDRESS_PATTERN, t):
            raise ValueError(f"token is not a 0x address: {token!r}")
        if min_transactions is None or int(min_transactions) <= 0:
            raise ValueError(f"min_transactions must be positive: {min_transactions!r}")
        return cls(a, t, int(min_transactions))


def account_candidates(logs: DataFrame, blocks: DataFrame, token: str, account: str) -> DataFrame:
    """The account's decoded transfers of the token up to the head, with their ranges."""
    return ingest.assign_block_ranges(decoded_for(logs, token=token, account=account), blocks)


@dataclass
class FillResult:
    incoming: DataFrame
    unmatched: DataFrame
    merged: DataFrame


def fill(
    logs: DataFrame,
    txns: DataFrame,
    blocks: DataFrame,
    existing: DataFrame,
    settings: FillSettings,
    materialize: bool = False,
) -> FillResult:
    """The fill as a lazy plan: threshold, dedupe, lookups, price filter, upsert.

    With `materialize`, the selected transactions are checkpointed to the session's
    checkpoint folder first, so writing both outputs does not select them twice.
    """
    ranged = account_candidates(logs, blocks, settings.token, settings.account)
    selected = ingest.take_recent_ranges(ranged, settings.min_transactions)
    last = ingest.dedupe_last(selected)
    if materialize:
        # One row per selected transaction: small, and read by both outputs below.
        last = last.checkpoint(eager=True)
    unmatched = ingest.unmatched_transfers(last, txns, blocks)
    enriched = ingest.enrich_transfers(last, txns, blocks)
    incoming = ingest.normalize_transfers(drop_unpriced(enriched))
    return FillResult(incoming, unmatched, ingest.upsert_transfers(existing, incoming))
