"""Standard JSON Schemas for the records that the library reads and writes."""

# One record of a review feed.
REVIEW_SCHEMA = {
    "type": "object",
    "required": ["restaurantId", "reviewId", "text", "rating", "publishedAt"],
    "additionalProperties": False,
    "properties": {
        "restaurantId": {"type": "integer", "exclusiveMinimum": 0},
        "reviewId": {"type": "integer", "exclusiveMinimum": 0},
        "text": {"type": "string", "minLength": 1},
        "rating": {"type": "number", "minimum": 1, "maximum": 10},
        "publishedAt": {"type": "string", "format": "date-time"},
    },
}

# A review schema that allows additional fields, in draft-07 for producers with an older validator.
LENIENT_REVIEW_SCHEMA = {
    **REVIEW_SCHEMA,
    "$schema": "http://json-schema.org/draft-07/schema#",
    "additionalProperties": True,
    "properties": {
        **REVIEW_SCHEMA["properties"],
        "photos": {"items": [{"type": "string"}], "additionalItems": False},
    },
    "dependencies": {
        "channel": ["appVersion"],
        "helpfulVotes": {"properties": {"text": {"minLength": 100}}},
    },
}

# One record of the per-restaurant aggregates.
AGGREGATE_SCHEMA = {
    "type": "object",
    "required": [
        "restaurantId",
        "reviewCount",
        "averageRating",
        "averageReviewLength",
        "reviewAge",
    ],
    "additionalProperties": False,
    "properties": {
        "restaurantId": {"type": "integer", "exclusiveMinimum": 0},
        "reviewCount": {"type": "integer", "exclusiveMinimum": 0},
        "averageRating": {"type": "number", "minimum": 1, "maximum": 10},
        "averageReviewLength": {"type": "integer", "minimum": 1},
        "reviewAge": {
            "type": "object",
            "required": ["oldest", "newest", "average"],
            "properties": {
                "oldest": {"type": "integer", "minimum": 0},
                "newest": {"type": "integer", "minimum": 0},
                "average": {"type": "integer", "minimum": 0},
            },
        },
    },
}
