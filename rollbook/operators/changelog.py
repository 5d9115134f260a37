"""Applying an ordered log of inserts, updates, replacements and deletes to a keyed table, without a loop.

An insert acts only on an absent key, an update or delete only on a present one, and a replacement always. So a
replacement or delete is a *reset*: nothing before it matters. What a stretch of one key's log does is settled by at
most three changes: its last reset, the first insert after that, and its last update.
"""

from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.values import holds
from rollbook.operators import skew
from rollbook.operators.joins import lookup_join
from rollbook.operators.keys import last_per_key
from rollbook.operators.numbering import PLACE, SLICE, sorted_slices
from rollbook.scratch import materialize

INSERT = "insert"
UPDATE = "update"
REPLACE = "replace"
DELETE = "delete"


@dataclass(frozen=True)
class ChangeLog:
    """The layout of a log: a table's columns, and for each change its id, its time and its kind.

    Changes act in order of `time`, then `change_id`. Rows with one `change_id` are redeliveries of one change.
    An update sets only the `updatable` columns.
    """

    key: str
    change_id: str
    time: str
    kind: str
    updatable: tuple[str, ...]

    @property
    def order(self) -> list[str]:
        return [self.time, self.change_id]

    def is_kind(self, *kinds: str) -> Column:
        return F.col(self.kind).isin(*kinds)

    def is_valid(self) -> Column:
        """Whether a change names a key and a known kind, and has an id and a time. Never null."""
        placed = (
            F.isnotnull(self.key) & F.isnotnull(self.change_id) & F.isnotnull(self.time)
        )
        return placed & holds(self.is_kind(INSERT, UPDATE, REPLACE, DELETE))

    def invalid(self, changes: DataFrame) -> DataFrame:
        """The changes that cannot act, each once."""
        return changes.where(~self.is_valid()).distinct()

    def end_states(self, table: DataFrame, changes: DataFrame) -> DataFrame:
        """The table's columns and `is_present` after all valid changes, for each key of the table or the log.

        The deciding changes are found by aggregates, so a hot key shrinks before the shuffle and repeats are harmless.
        """
        valid = changes.where(self.is_valid())
        live = valid.where(~self.is_kind(INSERT)).unionByName(
            self._inserts_after_reset(valid)
        )
        values = self._values(table)
        change = F.struct(self._position().alias("_position"), self.kind, *values)
        of_log = live.groupBy(self.key).agg(
            F.max(F.when(self.is_kind(REPLACE, DELETE), change)).alias("_reset"),
            F.min(F.when(self.is_kind(INSERT), change)).alias("_insert"),
            F.max(F.when(self.is_kind(UPDATE), change)).alias("_update"),
        )
        stored = self._as_changes(table, changes).select(
            self.key, change.alias("_stored")
        )
        deciding = of_log.join(stored, self.key, "full")
        reset = F.coalesce("_reset", "_stored")
        update = F.col("_update")
        created = F.when(reset[self.kind] == REPLACE, reset).otherwise(F.col("_insert"))
        edited = F.when(update["_position"] > created["_position"], update).otherwise(
            created
        )
        states = deciding.withColumns(
            {
                name: (edited if name in self.updatable else created)[name]
                for name in values
            }
        )
        return states.select(*table.columns, created.isNotNull().alias("is_present"))

    def apply(self, table: DataFrame, changes: DataFrame) -> DataFrame:
        """The table after all valid changes."""
        return self.end_states(table, changes).where("is_present").drop("is_present")

    def compact(self, changes: DataFrame) -> DataFrame:
        """Drop the valid changes that can no longer matter, whichever late ones may still arrive."""
        others = changes.where(~self.is_kind(INSERT)).withColumn(
            "_is_update", self.is_kind(UPDATE)
        )
        latest = last_per_key(others, [self.key, "_is_update"], self.order).drop(
            "_is_update"
        )
        return latest.unionByName(self._inserts_after_reset(changes))

    def trail(self, table: DataFrame, changes: DataFrame) -> DataFrame:
        """One row per change: its `outcome`, then `is_present` and the key's values right after it.

        The outcome is applied, duplicate_key, not_found or invalid; an invalid change shows no state.
        """
        values = self._values(table)
        replayed = self._replay_in_slices(
            table, changes, self._hot_keys(changes)
        ).dropna(subset=[self.change_id])
        refusal = F.when(self.is_kind(INSERT), "duplicate_key").otherwise("not_found")
        outcome = F.when(F.col("_applied"), "applied").otherwise(refusal)
        acted = replayed.select(
            self.change_id, self.key, outcome.alias("outcome"), "is_present", *values
        )
        invalid = self.invalid(changes).select(
            self.change_id, self.key, F.lit("invalid").alias("outcome")
        )
        return acted.unionByName(invalid, allowMissingColumns=True)

    def history(self, table: DataFrame, changes: DataFrame) -> DataFrame:
        """Every version that a row has had, with the id of the change that made it, `valid_from` and `valid_to`.

        A version holds from its change until the key's next applied one. The stored version has no start, the current
        one no end, and a deleted key no version. Changes made at one time give versions that end as they begin.
        """
        hot = self._hot_keys(changes)
        acted = self._replay_in_slices(table, changes, hot).where(
            F.col("_applied") & ~F.col("_opening")
        )
        next_time = F.lead(self.time).over(
            Window.partitionBy(self.key, SLICE).orderBy(*self.order)
        )
        versions = acted.withColumn("valid_to", next_time)
        if hot:
            # The last version of a slice ends with the first applied change of a later slice.
            sliced = acted.where(skew.get_salt_bucket_count(self.key, hot) > 1)
            starts = sliced.groupBy(self.key, SLICE).agg(
                F.min(self.time).alias("_start")
            )
            next_start = F.lead("_start").over(
                Window.partitionBy(self.key).orderBy(SLICE)
            )
            versions = versions.join(
                starts.withColumn("_next_start", next_start), [self.key, SLICE], "left"
            )
            versions = versions.withColumn(
                "valid_to", F.coalesce("valid_to", "_next_start")
            )
        valid_from = F.col(self.time).alias("valid_from")
        return versions.where("is_present").select(
            *table.columns, self.change_id, valid_from, "valid_to"
        )

    def _values(self, table: DataFrame) -> list[str]:
        return [name for name in table.columns if name != self.key]

    def _hot_keys(self, changes: DataFrame) -> dict[Hashable, int]:
        return skew.find_hot_keys(changes.where(self.is_valid()), self.key)

    def _replay_in_slices(
        self, table: DataFrame, changes: DataFrame, hot: Mapping[Hashable, int]
    ) -> DataFrame:
        """The stored rows and each valid change once, as `_in_slices` cuts them and `_replay` judges them."""
        # Naming the key as well lets the later split into hot and other keys run before this shuffle.
        once = changes.where(self.is_valid()).dropDuplicates([self.key, self.change_id])
        stored = self._as_changes(table, changes)
        values = self._values(table)
        events = self._in_slices(
            stored.unionByName(once.select(*stored.columns)), values, hot
        )
        return self._replay(events, [self.key, SLICE], values)

    def _position(self) -> Column:
        return F.struct(*self.order)

    def _as_changes(self, table: DataFrame, changes: DataFrame) -> DataFrame:
        """Stored rows as replacements with no time and no id, which sort before all of the changes."""
        unplaced = {
            name: F.lit(None).cast(changes.schema[name].dataType) for name in self.order
        }
        return table.withColumns(unplaced | {self.kind: F.lit(REPLACE)})

    def _inserts_after_reset(self, changes: DataFrame) -> DataFrame:
        resets = changes.where(self.is_kind(REPLACE, DELETE))
        last_reset = resets.groupBy(self.key).agg(
            F.max(self._position()).alias("_reset")
        )
        # Redeliveries would all get one salt, so they are dropped first.
        inserts = changes.where(self.is_kind(INSERT)).distinct()
        with_reset = lookup_join(
            inserts, last_reset, self.key, "left", row_id=self.order
        )
        return with_reset.where(~holds(self._position() < F.col("_reset"))).drop(
            "_reset"
        )

    def _replay(
        self, events: DataFrame, group: Sequence[str], values: Sequence[str]
    ) -> DataFrame:
        """Replay each group from an absent key. Adds `_applied` and `is_present`; `values` become the stored ones."""
        window = Window.partitionBy(*group).orderBy(*self.order)

        def latest(condition: Column, value: Column, up_to: int = 0) -> Column:
            frame = window.rowsBetween(Window.unboundedPreceding, up_to)
            return F.last(F.when(condition, value), ignorenulls=True).over(frame)

        # Applied or not, an insert leaves the key present and a delete leaves it absent.
        sets_presence = ~self.is_kind(UPDATE)
        leaves_present = ~self.is_kind(DELETE)
        was_present = holds(latest(sets_presence, leaves_present, up_to=-1))
        judged = events.withColumns(
            {
                "_applied": self.is_kind(REPLACE)
                | (self.is_kind(INSERT) != was_present),
                "is_present": holds(latest(sets_presence, leaves_present)),
            }
        )
        applied = F.col("_applied")
        row = F.struct(*values)
        carried = judged.withColumns(
            {
                "_created": latest(applied & sets_presence, row),
                "_edited": latest(applied, row),
            }
        )
        stored = {
            name: F.col("_edited" if name in self.updatable else "_created")[name]
            for name in values
        }
        shown = {
            name: F.when(F.col("is_present"), value) for name, value in stored.items()
        }
        return carried.withColumns(shown).drop("_created", "_edited")

    def _in_slices(
        self, events: DataFrame, values: Sequence[str], hot: Mapping[Hashable, int]
    ) -> DataFrame:
        """Add `SLICE` so that each key and slice fits a task and can be replayed on its own.

        The log of a hot key is cut into consecutive slices. Replaying only their deciding changes gives the state
        between slices, and each slice gets a change that restores that state, marked as `_opening`.
        """
        events = events.withColumn("_opening", F.lit(False))
        if not hot:
            return events.withColumn(SLICE, F.lit(0))
        is_hot = skew.get_salt_bucket_count(self.key, hot) > 1
        sliced = materialize(
            sorted_slices(
                events.where(is_hot), [self.key, *self.order], count=sum(hot.values())
            )
        )

        next_slice = F.lead(SLICE).over(
            Window.partitionBy(self.key).orderBy(*self.order)
        )
        outline = self._replay(
            self._deciding_changes(sliced), [self.key], values
        ).withColumn("_next", next_slice)
        restoring = F.when(F.col("is_present"), REPLACE).otherwise(DELETE)
        openings = outline.where(F.col("_next") != F.col(SLICE)).select(
            self.key,
            *values,
            restoring.alias(self.kind),
            F.col("_next").alias(SLICE),
            F.lit(True).alias("_opening")
        )
        others = events.where(~is_hot).withColumn(SLICE, F.lit(0))
        return others.unionByName(sliced.drop(PLACE)).unionByName(
            openings, allowMissingColumns=True
        )

    def _deciding_changes(self, sliced: DataFrame) -> DataFrame:
        """Per key and slice: the last reset, and after it the first insert and the last update."""
        window = Window.partitionBy(self.key, SLICE)
        place = F.col(PLACE)
        with_reset = sliced.withColumn(
            "_reset", F.max(F.when(self.is_kind(REPLACE, DELETE), place)).over(window)
        )
        marked = with_reset.where(~holds(place < F.col("_reset"))).withColumns(
            {
                "_insert": F.min(F.when(self.is_kind(INSERT), place)).over(window),
                "_update": F.max(F.when(self.is_kind(UPDATE), place)).over(window),
            }
        )
        return marked.where(
            place.isin(F.col("_reset"), F.col("_insert"), F.col("_update"))
        ).select(*sliced.columns)
