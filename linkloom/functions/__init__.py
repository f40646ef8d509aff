"""Column functions: vertex ids, key parsing, text forms, JSON bodies, row maps."""

from linkloom.functions.ids import integer_key_from_text, key_reason, vertex_id
from linkloom.functions.maps import row_to_map
from linkloom.functions.text import text_form

__all__ = ["integer_key_from_text", "key_reason", "row_to_map", "text_form", "vertex_id"]
