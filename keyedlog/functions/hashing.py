"""Key hashes that decide a record's log partition, as native expressions.

Both hashes are written with Spark's higher-order functions over the key's
bytes, so they run inside the JVM without a Python UDF.  Arithmetic is done in
``bigint`` and masked to 32 bits after every multiplication, which keeps ANSI
mode from raising on overflow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# murmur2 parameters of the default log-client partitioner.
MURMUR2_SEED = 0x9747B28C
MURMUR2_M = 0x5BD1E995
MASK32 = 0xFFFFFFFF


def _bind(value: str, var: str, body: str) -> str:
    """SQL evaluating ``value`` once as ``var`` inside ``body``.

    Inside higher-order functions an outer expression is evaluated again at
    every reference, so the key's bytes and each intermediate are bound first.
    """
    return f"element_at(transform(array({value}), {var} -> {body}), 1)"


def _indices_sql(count: str) -> str:
    """0 .. count-1 (empty when count is 0)."""
    return f"IF({count} > 0, sequence(0, {count} - 1), CAST(array() AS ARRAY<INT>))"


def _mul(a: str, b: int) -> str:
    return f"((({a}) * {b}) & {MASK32})"


def murmur2_sql(key: str) -> str:
    """SQL for the 32-bit murmur2 of the UTF-8 bytes of ``key`` (a non-negative bigint)."""
    m = MURMUR2_M
    # Little-endian 32-bit word i: the big-endian value of its 8 hex digits, byte-swapped.
    word = _bind("CAST(conv(substr(hx, 8 * i + 1, 8), 16, 10) AS BIGINT)", "be",
                 "shiftleft(be & 255, 24) | shiftleft(shiftright(be, 8) & 255, 16) | "
                 "shiftleft(shiftright(be, 16) & 255, 8) | (shiftright(be, 24) & 255)")
    k1 = _bind(_mul(word, m), "k1", _mul("k1 ^ shiftrightunsigned(k1, 24)", m))
    step = f"(h, i) -> ({_mul('h', m)}) ^ {k1}"
    body = f"aggregate({_indices_sql('n div 4')}, CAST({MURMUR2_SEED} AS BIGINT) ^ n, {step})"

    def byte(offset: str) -> str:
        return f"CAST(conv(substr(hx, 2 * ({offset}) + 1, 2), 16, 10) AS BIGINT)"

    base = "(n div 4) * 4"
    tail = (f"IF(n % 4 >= 3, shiftleft({byte(base + ' + 2')}, 16), 0) ^ "
            f"IF(n % 4 >= 2, shiftleft({byte(base + ' + 1')}, 8), 0) ^ "
            f"IF(n % 4 >= 1, {byte(base)}, 0)")
    with_tail = f"IF(n % 4 > 0, {_mul('h0 ^ (' + tail + ')', m)}, h0)"
    final = _bind(_mul("h1 ^ shiftrightunsigned(h1, 13)", m), "h2",
                  "h2 ^ shiftrightunsigned(h2, 15)")
    mixed = _bind(body, "h0", _bind(with_tail, "h1", final))
    inner = _bind("CAST(length(hx) div 2 AS BIGINT)", "n", mixed)
    return _bind(f"hex(encode({key}, 'UTF-8'))", "hx", inner)


def murmur2(key: str) -> Column:
    """32-bit murmur2 of the UTF-8 bytes of ``key`` (column name or SQL) as a non-negative bigint."""
    return F.expr(murmur2_sql(key))


def murmur2_partition(key: str, n: int | Column) -> Column:
    """Default partitioner: ``(murmur2(utf8(key)) & 0x7fffffff) mod n``; null for a null key.

    ``key`` is a column name or SQL expression.
    """
    n_col = n if isinstance(n, Column) else F.lit(int(n))
    h = F.expr(murmur2_sql(key))
    return F.when(F.expr(key).isNotNull(),
                  (h.bitwiseAND(F.lit(0x7FFFFFFF)) % n_col.cast("bigint")).cast("int"))


def string_hash_sql(key: str) -> str:
    """SQL for the 32-bit signed string hash ``h = 31*h + u`` over UTF-16 code units."""
    unit = "CAST(conv(substr(hx, 4 * i + 1, 4), 16, 10) AS BIGINT)"
    folded = (f"aggregate({_indices_sql('CAST(length(hx) div 4 AS INT)')}, CAST(0 AS BIGINT), "
              f"(h, i) -> (h * 31 + {unit}) & {MASK32})")
    signed = _bind(folded, "u", f"CAST(IF(u >= {1 << 31}, u - {1 << 32}, u) AS INT)")
    units = f"hex(encode({key}, 'UTF-16BE'))"
    return f"IF({key} IS NULL, NULL, {_bind(units, 'hx', signed)})"


def string_hash(key: str) -> Column:
    """The 32-bit signed string hash of ``key`` (column name or SQL expression)."""
    return F.expr(string_hash_sql(key))


def string_hash_partition(key: str, n: int) -> Column:
    """Custom partitioner: absolute value of the signed remainder of the string hash.

    The remainder keeps the sign of the hash (not ``pmod``), as the integer
    remainder does on the JVM.  Null keys give null: the caller rejects them.
    """
    return F.abs(string_hash(key).cast("bigint") % F.lit(int(n))).cast("int")


def spread_partition(n: int | Column, *cols: Column) -> Column:
    """A stable partition in [0, n) from other columns, used for null keys."""
    n = n if isinstance(n, Column) else F.lit(int(n))
    return F.pmod(F.xxhash64(*cols), n.cast("bigint")).cast("int")
