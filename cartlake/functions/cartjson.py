"""Reading the JSON text of a cart's item array.

A cart's ``products`` text is parsed once (strictly, as a VARIANT); when it
holds a JSON string, that string's content is parsed once more
(double-encoded carts).  Only an array yields items.  The array is split into
element texts and each element's fields are read as text, numbers keeping the
form they were written in, so an integer can be told from decimals, booleans
and nested values:

* ids and quantities are strict: a JSON integer or text of digits with an
  optional sign; another scalar (``2.5``, ``"2.5"``, ``true``) marks the item
  as bad; absent, null or nested values read as NULL;
* money is lenient: any JSON number, or numeric text, else NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# \z is the very end; $ would also match before a final newline.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_one_value(text) -> Column:
    """True when the whole text is one JSON value.

    The parser ignores what follows a value.  Within brackets and after a key,
    further text makes the whole invalid or adds an element.
    """
    t = _col(text)
    listed = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), t, F.lit("]"))), "$", "array<variant>")
    keyed = F.try_parse_json(F.concat(F.lit('{"k":'), t, F.lit("}")))
    return F.coalesce((F.size(listed) == 1) & keyed.isNotNull(), F.lit(False))


def array_text(text) -> Column:
    """The JSON text of the cart's item array; NULL unless it is an array.

    A JSON string holding an array is unwrapped once.
    """
    t = _col(text)
    v = F.try_parse_json(t)
    inner = F.try_variant_get(v, "$", "string")
    inner_is_array = F.try_variant_get(F.try_parse_json(inner), "$", "array<variant>").isNotNull()
    return F.when(is_one_value(t), (
        F.when(F.try_variant_get(v, "$", "array<variant>").isNotNull(), t)
        .when(inner_is_array & is_one_value(inner), inner)
    ))


def item_array(text) -> Column:
    """array<string> of the JSON texts of the cart's items, as written.

    Element texts keep their numbers as written (``2.0`` stays a decimal), so
    typing each element afterwards sees the source's own types.
    """
    return F.from_json(array_text(text), "array<string>")


def is_json_null(text) -> Column:
    """True when the text is the JSON literal null."""
    return F.coalesce(F.is_variant_null(F.try_parse_json(_col(text))), F.lit(False))


# Item fields read as text: a JSON string gives its content, a number or
# boolean its JSON text as written, a nested value its JSON text.
ITEM_FIELDS = "id string, quantity string, price string, total string, discountPercentage string"


def scalar_text(text: Column, element: Column, name: str) -> Column:
    """The text of an element's scalar field; NULL for a nested value.

    Nested values read as their JSON text.  A string may begin like one, and only
    then the element is parsed again for the field's type.
    """
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(element), f"$.{name}", "variant"))
    return F.when(~(text.startswith("{") | text.startswith("[")) | (kind == "STRING"), text)


def integer_value(text: Column) -> Column:
    """bigint of a JSON integer or integer text; NULL otherwise."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def is_bad_integer(text: Column) -> Column:
    """True when a scalar field's text is present and not integer-like (``2.5``,
    ``"2.5"``, ``2.0``, ``true``)."""
    return text.isNotNull() & ~text.rlike(INTEGER_TEXT)


def number_value(text: Column) -> Column:
    """double of a JSON number or numeric text; NULL otherwise (e.g. 'n/a')."""
    return F.when(text.rlike(NUMBER_TEXT), text.try_cast("double"))


def typed_items(text) -> Column:
    """array<struct> of the cart's items with typed fields and a ``bad`` flag.

    Each element is parsed once; typing reads the parsed text fields.
    """
    parsed = F.transform(item_array(text), lambda e: F.struct(e.alias("element"), F.from_json(e, ITEM_FIELDS).alias("f")))

    def typed(x: Column) -> Column:
        f = x["f"]
        return F.struct(
            x["element"].alias("element"),
            (is_bad_integer(scalar_text(f["id"], x["element"], "id"))
             | is_bad_integer(scalar_text(f["quantity"], x["element"], "quantity"))).alias("bad"),
            integer_value(f["id"]).alias("product_id"),
            integer_value(f["quantity"]).alias("quantity"),
            number_value(f["price"]).alias("unit_price"),
            number_value(f["discountPercentage"]).alias("discount_pct"),
            number_value(f["total"]).alias("line_total"),
        )

    return F.transform(parsed, typed)
