"""Rendering options for results published as JSON documents."""

# Timestamps in documents: ISO-8601 UTC with microseconds.
ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
JSON_OPTIONS = {"timestampFormat": ISO_MICROS, "timeZone": "UTC"}
