"""Feed parsers: landed payload tables -> typed rows, with rejects and reasons.

Every parser starts from a table of landed payloads (one row per download,
body as text) and never touches the network.  Bodies are decoded with
explicit schemas (``from_json`` / CSV splitting), exploded with their
position so that arrival order ``(landed_at, payload_id, position)`` is
explicit, and validated with built-in column expressions.
"""
