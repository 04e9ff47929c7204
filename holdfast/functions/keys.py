"""Join keys for identity resolution, needed because the source systems share no customer id."""


def email_key(column: str) -> str:
    """Lowercase an email address and trim surrounding spaces. Other whitespace is preserved."""
    return f"lower(trim({column}))"


def phone_key(column: str) -> str:
    """Strip non-digits from a phone number, keeping leading zeros and the country code."""
    return f"regexp_replace({column}, '[^0-9]+', '')"


def null_if_empty(column: str) -> str:
    """Replace empty strings with null so that blank keys never match."""
    return f"nullif({column}, '')"


def person_key(email: str, record_id: str) -> str:
    """Return a person's identity key: the normalised email, or the record id if the email is null.

    The unified customer id is the MD5 of this key.
    """
    return f"coalesce({email_key(email)}, {record_id})"
