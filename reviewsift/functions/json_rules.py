"""Strict JSON checks as Spark expressions over parsed VARIANT values.

``try_parse_json`` accepts only RFC 8259 documents (no single quotes, NaN,
comments or raw control characters) but stops after the first value, so a
line is parsed inside a wrapper ``[<line>,"<md5 of line>"]``: the line is one
value with nothing after it exactly when the wrapper's second element is that
hash and there is no third element.  The line is parsed once; every check
reads the parsed value.

Type checks never coerce: ``schema_of_variant`` reports how a value was
written.  Numbers parse as BIGINT, DECIMAL(p,s) with trailing zeros removed
(so scale 0 means a whole number), or DOUBLE (exponent form).
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewsift.functions.contract import FieldRule, ObjectRule
from reviewsift.functions.timefn import with_published_ts

TIMESTAMP_FIELD = "publishedAt"
LONG_MIN_AS_DOUBLE = -9.223372036854775808e18
LONG_LIMIT_AS_DOUBLE = 9.223372036854775808e18

# Rule kinds, in the order their reason codes are reported.
RULE_KINDS = ("required", "no_extra_keys", "types", "ranges", "min_length", "timestamp")
REASON_CODES = {
    "required": "missing_key",
    "no_extra_keys": "extra_key",
    "types": "bad_type",
    "ranges": "out_of_range",
    "min_length": "empty_text",
    "timestamp": "bad_timestamp",
}
NOT_OBJECT = "not_object"
# The rule kind that each contract keyword belongs to.
KEYWORD_KINDS = {
    "required": "required",
    "additionalProperties": "no_extra_keys",
    "type": "types",
    "exclusiveMinimum": "ranges",
    "minimum": "ranges",
    "maximum": "ranges",
    "multipleOf": "ranges",
    "maxLength": "ranges",
    "minLength": "min_length",
}


def strip_bom(value: Column) -> Column:
    """Drop one leading byte-order mark."""
    return F.regexp_replace(value, F.lit("\\A\ufeff"), F.lit(""))


def wrapped_parse(clean: Column) -> Column:
    """Parse ``[<line>,"<md5>"]`` so trailing text after the value is detectable."""
    return F.try_parse_json(F.concat(F.lit("["), clean, F.lit(',"'), F.md5(clean), F.lit('"]')))


def single_value_guard(wrapped: Column, clean: Column) -> Column:
    """True when the line held exactly one JSON value with only white space around it."""
    second = F.try_variant_get(wrapped, "$[1]", "string")
    third = F.variant_get(wrapped, "$[2]", "variant")
    return F.coalesce((second == F.md5(clean)) & third.isNull(), F.lit(False))


def first_value(wrapped: Column) -> Column:
    return F.variant_get(wrapped, "$[0]", "variant")


def as_object_map(value: Column) -> Column:
    """The value as ``map<string, variant>``; null unless it is a JSON object."""
    return value.try_cast("map<string,variant>")


def json_type(value: Column) -> Column:
    return F.schema_of_variant(value)


def is_number(tname: Column) -> Column:
    return tname.isin("BIGINT", "DOUBLE") | tname.startswith("DECIMAL(")


def as_long(value: Column) -> Column:
    return F.try_variant_get(value, "$", "bigint")


def as_double(value: Column) -> Column:
    return F.try_variant_get(value, "$", "double")


def as_string(value: Column) -> Column:
    return F.try_variant_get(value, "$", "string")


def is_whole_long(value: Column, tname: Column) -> Column:
    """A JSON number whose value is whole and fits a signed 64-bit integer."""
    d = as_double(value)
    whole_double = (d % F.lit(1.0) == 0) & (d >= F.lit(LONG_MIN_AS_DOUBLE)) & (d < F.lit(LONG_LIMIT_AS_DOUBLE))
    return (
        F.when(tname == "BIGINT", F.lit(True))
        .when(tname.startswith("DECIMAL(") & tname.endswith(",0)"), as_long(value).isNotNull())
        .when(tname == "DOUBLE", F.coalesce(whole_double, F.lit(False)))
        .otherwise(F.lit(False))
    )


def type_ok(value: Column, tname: Column, types: tuple[str, ...]) -> Column:
    """Whether the value has one of the declared types; none declared allow any."""
    if not types:
        return F.lit(True)
    fits = _has_type(value, tname, types[0])
    for declared in types[1:]:
        fits = fits | _has_type(value, tname, declared)
    return fits


def _has_type(value: Column, tname: Column, declared: str) -> Column:
    if declared == "integer":
        return is_whole_long(value, tname)
    if declared == "number":
        return is_number(tname)
    if declared == "string":
        return tname == "STRING"
    if declared == "boolean":
        return tname == "BOOLEAN"
    if declared == "null":
        return tname == "VOID"
    if declared == "object":
        return tname.startswith("OBJECT")
    if declared == "array":
        return tname.startswith("ARRAY")
    raise ValueError(declared)


def range_ok(value: Column, tname: Column, rule: FieldRule) -> Column:
    """Bounds on a correctly typed number; other values pass this rule."""
    bounds = []
    numeric = as_long(value) if "integer" in rule.types and "number" not in rule.types else as_double(value)
    if rule.exclusive_minimum is not None:
        bounds.append(numeric > F.lit(rule.exclusive_minimum))
    if rule.minimum is not None:
        bounds.append(numeric >= F.lit(rule.minimum))
    if rule.maximum is not None:
        bounds.append(numeric <= F.lit(rule.maximum))
    if not bounds:
        return F.lit(True)
    within = bounds[0]
    for b in bounds[1:]:
        within = within & b
    applies = type_ok(value, tname, rule.types) & is_number(tname)
    return F.when(applies, F.coalesce(within, F.lit(False))).otherwise(F.lit(True))


def min_length_ok(value: Column, tname: Column, rule: FieldRule) -> Column:
    if rule.min_length is None:
        return F.lit(True)
    return F.when(tname == "STRING", F.length(as_string(value)) >= F.lit(rule.min_length)).otherwise(F.lit(True))


def max_length_ok(value: Column, tname: Column, rule: FieldRule) -> Column:
    if rule.max_length is None:
        return F.lit(True)
    return F.when(tname == "STRING", F.length(as_string(value)) <= F.lit(rule.max_length)).otherwise(F.lit(True))


def multiple_ok(value: Column, tname: Column, rule: FieldRule) -> Column:
    """A number is an exact multiple, in decimal arithmetic; other values pass.

    A multiple never has more decimal places than the number it is a multiple of.
    """
    if rule.multiple_of is None:
        return F.lit(True)
    places = F.coalesce(F.regexp_extract(tname, r",(\d+)\)$", 1).try_cast("int"), F.lit(0))
    step = F.lit(rule.multiple_of)
    exact = F.try_variant_get(value, "$", "decimal(38,18)") % step == 0
    whole = F.when(places == 0, F.try_variant_get(value, "$", "decimal(38,0)") % step == 0)
    # Numbers too large for either decimal are judged as doubles.
    fits = F.coalesce(exact, whole, as_double(value) % F.lit(float(rule.multiple_of)) == 0)
    return F.when(is_number(tname), fits & (places <= 18)).otherwise(F.lit(True))


def _either(failures: dict[str, Column], more: dict[str, Column], where: Column) -> None:
    for keyword, failed in more.items():
        failed = F.coalesce(where & failed, F.lit(False))
        failures[keyword] = failures[keyword] | failed if keyword in failures else failed


def value_failures(value: Column, rule: FieldRule) -> dict[str, Column]:
    """For each keyword of ``rule``, whether ``value`` breaks it; every keyword is judged on its own."""
    tname = json_type(value)
    free = FieldRule(rule.name)
    failures = {}
    if rule.types:
        failures["type"] = ~type_ok(value, tname, rule.types)
    for keyword, name in (("exclusiveMinimum", "exclusive_minimum"), ("minimum", "minimum"), ("maximum", "maximum")):
        if getattr(rule, name) is not None:
            failures[keyword] = ~range_ok(value, tname, replace(free, **{name: getattr(rule, name)}))
    if rule.min_length is not None:
        failures["minLength"] = ~min_length_ok(value, tname, rule)
    if rule.max_length is not None:
        failures["maxLength"] = ~max_length_ok(value, tname, rule)
    if rule.multiple_of is not None:
        failures["multipleOf"] = ~multiple_ok(value, tname, rule)
    if rule.nested is not None:
        _either(failures, object_failures(as_object_map(value), rule.nested), tname.startswith("OBJECT"))
    return failures


def extra_value_failures(fields: Column, rule: ObjectRule) -> dict[str, Column]:
    """For each keyword under ``additionalProperties``, whether the value of any unlisted key breaks it."""
    if rule.extra_values is None:
        return {}
    names = rule.field_names()
    extra = F.map_values(F.map_filter(fields, lambda key, _: ~key.isin(names))) if names else F.map_values(fields)

    def breaks(keyword: str):
        return lambda value: value_failures(value, rule.extra_values)[keyword]

    return {keyword: F.exists(extra, breaks(keyword)) for keyword in value_failures(F.lit(None).cast("variant"), rule.extra_values)}


def object_failures(fields: Column, rule: ObjectRule) -> dict[str, Column]:
    """For each keyword of ``rule``, whether the object with these ``fields`` breaks it anywhere."""
    failures: dict[str, Column] = {}
    keys, always = F.map_keys(fields), F.lit(True)
    if rule.required:
        missing = F.array_except(F.array(*[F.lit(n) for n in rule.required]), keys)
        _either(failures, {"required": F.size(missing) > 0}, always)
    if not rule.additional_properties:
        _either(failures, {"additionalProperties": F.size(F.array_except(keys, F.lit(rule.field_names()).cast("array<string>"))) > 0}, always)
    _either(failures, extra_value_failures(fields, rule), always)
    for prop in rule.properties:
        value = F.try_element_at(fields, F.lit(prop.name))
        _either(failures, value_failures(value, prop), value.isNotNull())
    return failures


def timestamp_ok(tname: Column, ts: Column) -> Column:
    """publishedAt is a string naming a real UTC instant in the feed's format."""
    return F.coalesce((tname == "STRING") & ts.isNotNull(), F.lit(False))


def _all(conditions: list[Column]) -> Column:
    if not conditions:
        return F.lit(True)
    out = conditions[0]
    for c in conditions[1:]:
        out = out & c
    return out


class StagedObject:
    """Column names holding an object's fields, their JSON types and nested objects.

    Fields are extracted into their own columns first so every rule reads a
    small column instead of repeating the extraction; this keeps generated
    code compact enough for whole-stage codegen.
    """

    def __init__(self, map_col: str, rule: ObjectRule, prefix: str):
        self.map_col = map_col
        self.rule = rule
        self.prefix = prefix
        self.value: dict[str, str] = {}
        self.type: dict[str, str] = {}
        self.nested: dict[str, StagedObject] = {}
        self.ts: str | None = None


def staged_names(rule: ObjectRule, prefix: str = "_f", top_level: bool = True) -> StagedObject:
    """The column names ``stage_object`` gives each field of ``rule``; a pure function of the rule."""
    staged = StagedObject("", rule, prefix)
    names = rule.field_names()
    if top_level and TIMESTAMP_FIELD not in names:
        names = [*names, TIMESTAMP_FIELD]
    for i, name in enumerate(names):
        staged.value[name] = f"{prefix}{i}_v"
        staged.type[name] = f"{prefix}{i}_t"
    if top_level:
        staged.ts = f"{prefix}_ts"
    return staged


def stage_object(df: DataFrame, map_col: str, rule: ObjectRule, prefix: str = "_f", top_level: bool = True):
    """Add field, type and nested-object columns for ``rule``; return (df, staged)."""
    staged = staged_names(rule, prefix, top_level)
    staged.map_col = map_col
    names = list(staged.value)
    df = df.select("*", *[F.try_element_at(F.col(map_col), F.lit(n)).alias(staged.value[n]) for n in names])
    df = df.select("*", *[json_type(F.col(staged.value[n])).alias(staged.type[n]) for n in names])
    for i, prop in enumerate(rule.properties):
        if prop.nested is not None:
            inner_map = f"{prefix}{i}_m"
            df = df.withColumn(inner_map, as_object_map(F.col(staged.value[prop.name])))
            df, staged.nested[prop.name] = stage_object(df, inner_map, prop.nested, f"{prefix}{i}_", top_level=False)
    if top_level:
        ts_text = F.when(F.col(staged.type[TIMESTAMP_FIELD]) == "STRING", as_string(F.col(staged.value[TIMESTAMP_FIELD])))
        df = df.withColumn(f"{prefix}_ts_text", ts_text)
        df = with_published_ts(df, f"{prefix}_ts_text", staged.ts)
    return df, staged


def object_rules(staged: StagedObject, top_level: bool = True) -> dict[str, Column]:
    """One boolean column per rule kind for a staged object.

    Absent keys and wrongly typed values only fail the rule that is about
    them; a nested object's rules fold into the same kinds.
    """
    rule = staged.rule
    keys = F.map_keys(F.col(staged.map_col))
    kinds: dict[str, list[Column]] = {k: [] for k in RULE_KINDS}
    if rule.required:
        missing = F.array_except(F.array(*[F.lit(n) for n in rule.required]), keys)
        kinds["required"].append(F.size(missing) == 0)
    if not rule.additional_properties:
        allowed = F.array(*[F.lit(n) for n in rule.field_names()]) if rule.properties else F.array().cast("array<string>")
        kinds["no_extra_keys"].append(F.size(F.array_except(keys, allowed)) == 0)
    for keyword, failed in extra_value_failures(F.col(staged.map_col), rule).items():
        kinds[KEYWORD_KINDS[keyword]].append(~failed)
    for prop in rule.properties:
        value, tname = F.col(staged.value[prop.name]), F.col(staged.type[prop.name])
        present = value.isNotNull()
        kinds["types"].append(~present | type_ok(value, tname, prop.types))
        kinds["ranges"].append(~present | range_ok(value, tname, prop))
        kinds["ranges"].append(~present | (max_length_ok(value, tname, prop) & multiple_ok(value, tname, prop)))
        kinds["min_length"].append(~present | min_length_ok(value, tname, prop))
        if prop.nested is not None:
            inner = object_rules(staged.nested[prop.name], top_level=False)
            is_obj = tname.startswith("OBJECT")
            for kind, check in inner.items():
                kinds[kind].append(~present | ~is_obj | F.coalesce(check, F.lit(True)))
    if top_level:
        value, tname = F.col(staged.value[TIMESTAMP_FIELD]), F.col(staged.type[TIMESTAMP_FIELD])
        ts_ok = timestamp_ok(tname, F.col(staged.ts))
        if TIMESTAMP_FIELD in rule.required:
            kinds["timestamp"].append(ts_ok)
        else:
            kinds["timestamp"].append(value.isNull() | ts_ok)
    return {k: F.coalesce(_all(v), F.lit(False)) for k, v in kinds.items()}
