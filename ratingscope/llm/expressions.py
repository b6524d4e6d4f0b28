"""Array and span expressions from built-in functions, none of them quadratic in a text's length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with `value` evaluated once, even where `body` uses it inside a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """The running totals of an array under an associative `combine`, in log2(size) passes."""

    def widen(totals: Column, stride: Column) -> Column:
        return F.transform(
            totals,
            lambda own, at: F.when(at < stride, own).otherwise(
                combine(totals[at - stride], own)
            ),
        )

    def scan(array: Column) -> Column:
        passes = F.sequence(F.lit(0), F.length(F.bin(F.size(array))) - 1)
        return F.aggregate(
            F.transform(passes, lambda n: F.pow(2, n).cast("int")), array, widen
        )

    return let(values, scan)


def concat_bytes(pieces: Column) -> Column:
    """Concatenate an array of byte strings, which need not be valid UTF-8."""
    return F.array_join(pieces.cast("array<string>"), "").cast("binary")


def redact(text: Column, spans: Column, mask: str = "[REDACTED]") -> Column:
    """`text` with one `mask` for each stretch that `spans` cover; they may overlap."""

    def assemble(parts: Column) -> Column:
        letters = parts["letters"]
        starts = parts["starts"]
        reach = parts["reach"]

        def following(end: Column, at: Column) -> Column:
            upcoming = F.get(starts, at + 1)
            length = F.coalesce(upcoming, F.size(letters)) - end
            kept = F.array_join(F.slice(letters, end + 1, length), "")
            return F.when(upcoming.isNull() | (length > 0), kept)

        head = F.array_join(F.slice(letters, 1, starts[0]), "")
        return F.concat_ws(mask, head, F.transform(reach, following))

    # Sorted on their own, starts and ends leave exactly the gaps that no span covers.
    parts = F.struct(
        F.split(text, "").alias("letters"),
        F.sort_array(spans["start"]).alias("starts"),
        F.sort_array(spans["end"]).alias("reach"),
    )
    return F.when(F.size(spans) > 0, let(parts, assemble)).otherwise(text)
