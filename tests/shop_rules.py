"""A plain-Python statement of the shop-log redaction rules, for tests."""

import json

FIELDS = {"email", "phoneNbr", "birthday", "isRegistered", "isLogin", "addr", "gender"}


def _no_dupes(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("repeated key")
    return dict(pairs)


def _reject_constant(name):
    raise ValueError(name)


def redact(line):
    """(value, status) for one non-empty line."""
    parts = line.split(" ", 3)
    if len(parts) < 4:
        return None, "no_payload"
    text = parts[3]
    try:
        obj = json.loads(text, object_pairs_hook=_no_dupes, parse_constant=_reject_constant)
    except ValueError:
        return "{}", "bad_json"
    if not isinstance(obj, dict):
        return "{}", "bad_json"
    if "u" not in obj:
        return text, "no_user"
    if not isinstance(obj["u"], dict):
        return "{}", "bad_user"
    obj["u"] = {k: v for k, v in obj["u"].items() if k not in FIELDS}
    return json.dumps(obj), "ok"
