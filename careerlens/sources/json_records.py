"""Records in JSON text: whole values, arrays cut into records, and fields of records as text.

An array is first cut into the text of its records, and each record is parsed on its own.  So the
size of a page or file is limited by what a string column holds only, and a repeated key keeps its
last value, as in other JSON readers, whatever the session is set to.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it occurs there."""
    return F.transform(F.array(value), use)[0]


def whole_value(text: Column) -> Column:
    """``text`` if it is one JSON value from end to end, else null; cut-off text and further text are not."""
    values = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", STRICT)
    return once(values, lambda v: F.when(F.size(v) == 1, v[0]))


def is_object(value: Column) -> Column:
    return F.coalesce(value.startswith("{"), F.lit(False))


def records_of(array: Column) -> Column:
    """The records of a JSON array as text; null if ``array`` is something else."""
    return F.from_json(array, "array<string>", STRICT)


def records_under(value: Column, key: str) -> Column:
    """The records of the array that a JSON object holds under ``key``; null if it holds none."""
    return F.from_json(value, f"{key} array<string>", STRICT)[key]


def parsed_record(record: Column, keys: list[str]) -> Column:
    """The parts of a JSON object that :class:`Record` reads; make it a column of its own, to parse once."""
    values = F.from_json(record, ", ".join(f"`{key}` string" for key in keys), STRICT)
    return F.struct(values.alias("values"), F.json_object_keys(record).alias("present"))


class Record:
    """The fields of a JSON object as text."""

    def __init__(self, parsed: Column):
        self._values, self._present = parsed["values"], parsed["present"]

    def has(self, key: str) -> Column:
        return F.coalesce(F.array_contains(self._present, key), F.lit(False))

    def text(self, key: str) -> Column:
        """The value of ``key``: ``''`` when the key is absent, null when it is JSON null."""
        return F.when(self.has(key), self._values[key]).otherwise("")

    def id_verdict(self) -> tuple[Column, Column, Column]:
        """``(raw_id, reason, usable_id)`` of the record's ``id``.

        Usable ids are integers or digit strings (optional minus) within 64 bits, not 0.
        """
        text = self._values["id"]
        number = F.when(text.rlike(r"^-?[0-9]+\z"), text).try_cast("long")
        reason = (
            F.when(~self.has("id"), F.lit("absent"))
            .when(text.isNull(), F.lit("null"))
            .when(text == "", F.lit("empty"))
            .when(number.isNull(), F.lit("invalid"))
            .when(number == 0, F.lit("zero"))
            .otherwise(F.lit("usable"))
        )
        return self.text("id"), reason, F.when(reason == "usable", number)
