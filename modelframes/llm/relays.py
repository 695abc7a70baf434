"""Multi-hop shuffles that group entries from many blocks by key and route the results back to their source blocks.

Entries are shuffled in batches: rows with one array per column. If every block sent a batch to every bucket, the row
count would grow quadratically with the number of blocks until each row held a single entry. Above ``MAX_FAN_OUT``
blocks, batches are therefore unpacked and regrouped at intermediate nodes, each with a fan-in and fan-out of about the
square root of the block count.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from modelframes.llm.texts import list_array
from modelframes.llm.vectors import run_bounds

# Maximum number of batches a block's entries are split into. This keeps a dozen or more entries in each batch.
MAX_FAN_OUT = 2**13

# Returns two masks: the resolved entries, and those to forward for comparison with other blocks. They may overlap.
Resolver = Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class ShuffleRouter:
    """Routes entries between nodes whose ids (``station``) have ``n_hops`` digits in base ``fan_out``.

    Each block starts at the node with the same id. Each hop is one shuffle, which sets one digit of an entry's node id
    to the corresponding digit of its destination.
    """

    fan_out: int
    n_hops: int
    n_tasks: int

    @classmethod
    def between(cls, n_blocks: int, n_tasks: int) -> ShuffleRouter:
        n_hops = next(hops for hops in count(1) if MAX_FAN_OUT**hops >= n_blocks)
        return cls(
            next(base for base in count(1) if base**n_hops >= n_blocks), n_hops, n_tasks
        )

    def dealt(self, df: DataFrame, key: str) -> GroupedData:
        """Group rows by block or node id, assigning the groups to partitions round-robin."""
        return df.toDF(*df.columns).repartitionById(self.n_tasks, key).groupBy(key)

    def posted(
        self, station: int, entries: pa.Table, settled: pa.Table, hop: int = 0
    ) -> pa.Table:
        """Batch ``entries`` for the next hop towards their buckets, keyed by ``names``.

        The already resolved entries in ``settled`` stay at the current node.
        """
        buckets = entries["names"].to_numpy() % self.fan_out**self.n_hops
        outgoing = _packed(
            entries, self._next_stations(station, buckets, hop), settled=False
        )
        retained = _packed(settled, np.full(len(settled), station), settled=True)
        return pa.concat_tables([outgoing, retained], promote_options="default")

    def replies(
        self, batches_df: DataFrame, resolver: Resolver, reply_col: str
    ) -> DataFrame:
        """Run the shuffle and return, per ``block``, arrays of the ``reply_col`` values of its resolved entries.

        The ``blocks`` column holds each entry's source block. Intermediate nodes also apply ``resolver`` and forward
        only the entries it selects. This bounds skew: no node receives more than ``fan_out`` entries per key, even if
        the key occurs in every block.
        """
        result_cols = ["blocks", reply_col]
        forward_schema = batches_df.schema
        return_schema = batches_df.select("station", "settled", *result_cols).schema

        def make_forward_hop(hop: int) -> Callable[[pa.Table], pa.Table]:
            def resolve_and_route(incoming: pa.Table) -> pa.Table:
                station = incoming["station"][0].as_py()
                was_resolved = pc.field("settled")
                entries = _flatten_list_columns(
                    incoming.filter(~was_resolved), incoming.column_names[2:]
                )
                is_resolved, should_forward = resolver(entries)
                previously_resolved = _flatten_list_columns(
                    incoming.filter(was_resolved), result_cols
                )
                resolved = pa.concat_tables(
                    [
                        previously_resolved,
                        entries.select(result_cols).filter(is_resolved),
                    ]
                )
                if hop == self.n_hops:
                    return self._returned(station, resolved, hop - 1)
                return self.posted(
                    station, entries.filter(should_forward), resolved, hop
                )

            return resolve_and_route

        def make_return_hop(hop: int) -> Callable[[pa.Table], pa.Table]:
            return lambda incoming: self._returned(
                incoming["station"][0].as_py(),
                _flatten_list_columns(incoming, result_cols),
                hop,
            )

        for hop in range(1, self.n_hops + 1):
            schema = forward_schema if hop < self.n_hops else return_schema
            batches_df = self.dealt(batches_df, "station").applyInArrow(
                make_forward_hop(hop), schema
            )
        for hop in reversed(range(self.n_hops - 1)):
            batches_df = self.dealt(batches_df, "station").applyInArrow(
                make_return_hop(hop), return_schema
            )
        return batches_df.select("station", reply_col).toDF("block", reply_col)

    def _returned(self, station: int, settled: pa.Table, hop: int) -> pa.Table:
        return _packed(
            settled,
            self._next_stations(station, settled["blocks"].to_numpy(), hop),
            settled=True,
        )

    def _next_stations(
        self, station: int, destinations: np.ndarray, hop: int
    ) -> np.ndarray:
        stride = self.fan_out**hop
        return (
            station
            + (destinations // stride % self.fan_out - station // stride % self.fan_out)
            * stride
        )


def _packed(entries: pa.Table, node_ids: np.ndarray, settled: bool) -> pa.Table:
    """Pack the entries into one batch row per destination in ``node_ids``."""
    order = np.argsort(
        node_ids.astype(np.min_scalar_type(node_ids.max(initial=0))), kind="stable"
    )
    bounds = run_bounds(node_ids[order])
    destinations = node_ids[order[bounds[:-1]]].astype(np.int32)
    list_columns = {
        name: list_array(entries[name].to_numpy()[order], bounds)
        for name in entries.column_names
    }
    return pa.table(
        {
            "station": destinations,
            "settled": np.full(len(destinations), settled),
            **list_columns,
        }
    )


def _flatten_list_columns(batches: pa.Table, names: list[str]) -> pa.Table:
    return pa.table({name: pc.list_flatten(batches[name]) for name in names})
