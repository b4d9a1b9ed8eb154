"""Identifier extraction, crosswalk translation and title/file partitioning of metadata.

The crosswalk is configuration. It is read once, size-checked and compiled into
literal Column expressions, so translation runs inside whole-stage code generation on
each package row: no join against the rules and no shuffle.

Rule kinds: 'rename' copies the value to the target field; 'map' looks a string value
up case-sensitively (a miss rejects the package as 'unknown_type'); 'not_true' gives
boolean false for boolean true and true for any other value; 'scheme' renames an
identifier scheme found in ``dc_identifier``. Callers can add ``Transform`` rules, which
compute the target value with a column function of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropdrain.functions.config_tables import collect_config

IDENTIFIER_FIELD = "dc_identifier"
TARGET_IDENTIFIER = "identifier"


@dataclass(frozen=True)
class Transform:
    """A rule that computes a target field.

    ``function`` gets the source entry, a struct column of ``kind`` ('string', 'bool' or 'list'), ``value`` (text;
    compact JSON for a list) and ``items`` (elements of a list of plain strings), and returns the
    target's value as text, of kind ``kind``. It is compiled into the plan, so it may use built-in column
    functions only. A null or blank result gives no field and rejects nothing.
    """

    source_field: str
    target_field: str
    function: Callable[[Column], Column]
    kind: str = "string"


@dataclass
class Crosswalk:
    """Compiled translation rules."""

    renames: list[tuple[str, str]] = field(default_factory=list)
    maps: dict[str, tuple[str, dict[str, str]]] = field(default_factory=dict)
    not_true: list[tuple[str, str]] = field(default_factory=list)
    schemes: dict[str, str] = field(default_factory=dict)
    transforms: list[Transform] = field(default_factory=list)

    @classmethod
    def from_table(cls, crosswalk: DataFrame, transforms: Iterable[Transform] = ()) -> "Crosswalk":
        """The rules of a crosswalk table, and ``transforms`` beside them."""
        cw = cls(transforms=list(transforms))
        for r in collect_config(crosswalk):
            if r.rule == "rename":
                cw.renames.append((r.source_field, r.target_field))
            elif r.rule == "map":
                target, table = cw.maps.setdefault(r.source_field, (r.target_field, {}))
                table[r.source_value] = r.target_value
            elif r.rule == "not_true":
                cw.not_true.append((r.source_field, r.target_field))
            elif r.rule == "scheme":
                cw.schemes[r.source_field] = r.target_field
            else:
                raise ValueError(f"unknown crosswalk rule {r.rule!r}")
        cw.renames.sort()
        cw.not_true.sort()
        return cw

    def mapped_fields(self) -> list[str]:
        """Source fields that some non-scheme rule translates."""
        return sorted({source for source, _, _ in self.field_rules()})

    def without(self, source_field: str) -> "Crosswalk":
        """A copy without the rules for one source field; identifier schemes stay."""
        return replace(
            self, renames=[r for r in self.renames if r[0] != source_field],
            maps={s: m for s, m in self.maps.items() if s != source_field},
            not_true=[r for r in self.not_true if r[0] != source_field],
            transforms=[t for t in self.transforms if t.source_field != source_field])

    def active_transforms(self) -> list[Transform]:
        """Transforms that apply: a map rule for the same two fields takes the place of a transform."""
        mapped = {(s, t) for s, (t, _) in self.maps.items()}
        return [t for t in self.transforms if (t.source_field, t.target_field) not in mapped]

    def field_rules(self) -> list[tuple[str, str, str]]:
        """(source_field, target_field, rule) of every non-scheme rule, in a fixed order."""
        rules = [(s, t, "rename") for s, t in self.renames]
        rules += [(s, t, "map") for s, (t, _) in sorted(self.maps.items())]
        rules += [(s, t, "not_true") for s, t in self.not_true]
        rules += [(t.source_field, t.target_field, f"transform {n}") for n, t in enumerate(self.active_transforms())]
        return rules


def _lit_map(d: dict[str, str]) -> Column:
    if not d:
        return F.create_map().cast("map<string,string>")
    return F.create_map(*[F.lit(x) for kv in sorted(d.items()) for x in kv])


def _rule_table(cw: Crosswalk) -> Column:
    """The non-scheme rules as a literal array of (src, target, rule, idx)."""
    rows = [F.struct(F.lit(src).alias("src"), F.lit(target).alias("target"), F.lit(rule).alias("rule"),
                     F.lit(idx).alias("idx"))
            for idx, (src, target, rule) in enumerate(cw.field_rules())]
    if not rows:
        return F.array().cast("array<struct<src:string,target:string,rule:string,idx:int>>")
    return F.array(*rows)


def _map_values(cw: Crosswalk) -> Column:
    """Literal map from source field, NUL, source value to target value of all 'map' rules."""
    return _lit_map({f"{src}\u0000{sv}": tv for src, (_, table) in cw.maps.items() for sv, tv in table.items()})


def with_identifiers(df: DataFrame, cw: Crosswalk, clean: str = "clean") -> DataFrame:
    """Add ``ids`` (scheme, pos, value) and ``id_bad`` from the package's dc_identifier.

    A string is a one-entry list; each entry splits at its first ':' (no colon: value
    ''), the scheme is renamed by the 'scheme' rules, and pos counts earlier entries of
    the same scheme. id_bad is true for a boolean or a list holding a boolean or a list.
    A package without dc_identifier gets an empty array.
    """
    idv = field_entry(F.col(clean), IDENTIFIER_FIELD)
    raw = (
        F.when(idv.isNull(), F.array().cast("array<string>"))
        .when(idv["kind"] == "string", F.array(idv["value"]))
        .when((idv["kind"] == "list") & idv["items"].isNotNull(), idv["items"])
    )
    scheme_map = _lit_map(cw.schemes)

    def split_one(s):
        parts = F.split(s, ":", 2)
        return F.struct(F.coalesce(F.try_element_at(scheme_map, parts[0]), parts[0]).alias("scheme"),
                        F.coalesce(F.get(parts, 1), F.lit("")).alias("value"))

    df = df.withColumn("_id_raw", raw).withColumns({
        "id_bad": F.col(clean).isNotNull() & F.col("_id_raw").isNull(),
        "_id_split": F.transform(F.coalesce("_id_raw", F.array().cast("array<string>")), split_one),
    })
    renamed = F.col("_id_split")
    ids = F.transform(
        renamed,
        lambda e, i: F.struct(
            e["scheme"].alias("scheme"),
            F.size(F.filter(renamed, lambda x, j: (j < i) & (x["scheme"] == e["scheme"]))).alias("pos"),
            e["value"].alias("value"),
        ),
    )
    return df.withColumn("ids", ids)


def with_translated(df: DataFrame, cw: Crosswalk, clean: str = "clean", extra: dict | None = None) -> DataFrame:
    """Add ``translated`` (field, kind, value) and ``unknown_type`` to rows with ``ids``.

    First one 'list' entry per identifier scheme, valued by the compact JSON array of its
    values, then one entry per crosswalk rule whose source field is present. A crosswalk
    target replaces a scheme of the same name; when several rules give one target, the
    greatest source field wins, then the greatest value.
    """
    rules, mapvals = _rule_table(cw), _map_values(cw)
    entries = F.col(clean)

    def lookup(e):
        return F.try_element_at(mapvals, F.concat(e["field"], F.lit("\u0000"), e["value"]))

    def apply(e, r):
        mapped = lookup(e)
        kind = (F.when(r["rule"] == "rename", e["kind"]).when(r["rule"] == "map", F.lit("string"))
                .otherwise(F.lit("bool")))
        value = (F.when(r["rule"] == "rename", e["value"]).when(r["rule"] == "map", mapped)
                 .otherwise(F.when((e["kind"] == "bool") & (e["value"] == "true"), F.lit("false"))
                            .otherwise(F.lit("true"))))
        for n, transform in enumerate(cw.active_transforms()):
            own = r["rule"] == f"transform {n}"
            kind = F.when(own, F.lit(transform.kind)).otherwise(kind)
            value = F.when(own, transform.function(e).cast("string")).otherwise(value)
        return F.struct(r["target"].alias("field"), kind.alias("kind"), value.alias("value"),
                        e["field"].alias("source"), r["idx"].alias("rule_idx"), r["rule"].alias("rule"))

    produced = F.flatten(F.transform(
        entries, lambda e: F.transform(F.filter(rules, lambda r: r["src"] == e["field"]), lambda r: apply(e, r))))
    unknown = F.exists(entries, lambda e: F.exists(rules, lambda r: (r["src"] == e["field"]) & (r["rule"] == "map"))
                       & ~((e["kind"] == "string") & lookup(e).isNotNull()))
    if cw.active_transforms():
        produced = F.filter(produced, lambda x: ~x["rule"].startswith("transform") | ~F.coalesce(x["value"], F.lit("")).isin("", "[]"))
    df = df.withColumns({"_produced": produced, "unknown_type": F.coalesce(unknown, F.lit(False))})
    p = F.col("_produced")

    def precedence(x):
        return F.struct(x["source"], x["value"], x["rule_idx"])

    winners = F.filter(p, lambda x: ~F.exists(p, lambda y: (y["field"] == x["field"]) & (precedence(y) > precedence(x))))
    df = df.withColumn("_winners", F.transform(winners, lambda x: F.struct(
        x["field"].alias("field"), x["kind"].alias("kind"), x["value"].alias("value"))))
    ids = F.col("ids")
    schemes = F.array_distinct(F.transform(ids, lambda x: x["scheme"]))
    scheme_entries = F.transform(schemes, lambda s: F.struct(
        s.alias("field"), F.lit("list").alias("kind"),
        F.to_json(F.transform(F.filter(ids, lambda x: x["scheme"] == s), lambda x: x["value"])).alias("value")))
    w = F.col("_winners")
    kept = F.filter(scheme_entries, lambda s: ~F.exists(w, lambda x: x["field"] == s["field"]))
    return df.withColumns({"translated": F.concat(kept, w), **(extra or {})})


def with_translation(cleaned: DataFrame, cw: Crosswalk) -> DataFrame:
    """Add ``ids``, ``id_bad``, ``translated`` and ``reject_reason`` to package rows
    carrying ``clean``.

    reject_reason is the parse error for malformed packages, else 'bad_identifier'
    (checked first) or 'unknown_type', else null.
    """
    reason = (F.when(F.col("error").isNotNull(), F.col("error"))
              .when(F.col("id_bad"), F.lit("bad_identifier"))
              .when(F.col("unknown_type"), F.lit("unknown_type")))
    df = with_translated(with_identifiers(cleaned, cw), cw, extra={"reject_reason": reason})
    return df.drop("_id_raw", "_id_split", "_produced", "_winners")


def field_entry(entries: Column, name: str | Column) -> Column:
    """The (field, kind, value) entry named ``name``, or null."""
    return F.get(F.filter(entries, lambda x: x["field"] == name), 0)


def title_fields(archive_fields: DataFrame) -> list[str]:
    """Known target fields at title level, from the archive field table."""
    return sorted(r.field for r in collect_config(archive_fields) if r.level == "title")


def level_of(field_col: Column, titles: list[str]) -> Column:
    return F.when(field_col.isin(titles), F.lit("title")).otherwise(F.lit("file"))


def json_value(kind: Column, value: Column) -> Column:
    """The JSON text of a metadata value: strings quoted and escaped, booleans and lists as is."""
    quoted = F.regexp_extract(F.to_json(F.array(value)), r"(?s)^\[(.*)\]$", 1)
    return F.when(kind == "string", quoted).otherwise(value)


def json_object(entries: Column) -> Column:
    """Compact JSON object of (field, kind, value) entries, keys in UTF-8 byte order."""
    ordered = F.array_sort(entries)
    members = F.transform(ordered, lambda x: F.concat(json_value(F.lit("string"), x["field"]), F.lit(":"),
                                                      json_value(x["kind"], x["value"])))
    return F.concat(F.lit("{"), F.array_join(members, ","), F.lit("}"))


def as_value(kind: Column, value: Column) -> Column:
    """A (kind, value) entry as the catalog's Value struct (kind, text, items)."""
    return F.struct(
        kind.alias("kind"),
        F.when(kind != "list", value).alias("text"),
        F.when(kind == "list", F.from_json(value, "array<string>")).alias("items"),
    )


def translation_changes(cleaned: DataFrame, old: Crosswalk, new: Crosswalk) -> DataFrame:
    """(bucket, key, field, old_kind, old_value, new_kind, new_value) of each translated field of a
    well-formed package whose kind or value differs between two crosswalks; both are null on the side that
    lacks the field. A rejected package has no fields. Both translations are made of one package row, so nothing is joined."""
    def translated(df: DataFrame, cw: Crosswalk, name: str) -> DataFrame:
        nothing = F.array().cast("array<struct<field:string,kind:string,value:string>>")
        fields = F.when(F.col("reject_reason").isNull(), F.col("translated")).otherwise(nothing)
        return with_translation(df, cw).withColumn(name, fields).drop("ids", "id_bad", "unknown_type", "translated", "reject_reason")

    both = translated(translated(cleaned.filter(F.col("has_content") & F.col("error").isNull()), old, "old"), new, "new")
    names = F.array_union(F.transform("old", lambda x: x["field"]), F.transform("new", lambda x: x["field"]))
    sides = F.transform(names, lambda n: F.struct(
        n.alias("field"), field_entry(F.col("old"), n).alias("old"), field_entry(F.col("new"), n).alias("new")))
    return both.select("bucket", "key", F.explode(F.filter(sides, lambda s: ~s["old"].eqNullSafe(s["new"]))).alias("s")).select(
        "bucket", "key", "s.field", F.col("s.old.kind").alias("old_kind"), F.col("s.old.value").alias("old_value"),
        F.col("s.new.kind").alias("new_kind"), F.col("s.new.value").alias("new_value"))
