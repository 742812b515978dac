"""Plain Python reference implementations of the order-dependent jobs, applying writes in order."""

import json
from collections import Counter
from collections.abc import Iterator

from tests.support.exports import read_export_rows


def parse_json_object(text: str | None) -> dict | None:
    """Parse the text as a single JSON object, returning None for anything else."""
    try:
        value = json.loads(text)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def field(value: object, path: str, field_type: type | None = None, bits: int = 64):
    """Return a nested field, or None if it is missing, has the wrong type or overflows ``bits``."""
    for name in path.split("."):
        value = value.get(name) if isinstance(value, dict) else None
    if field_type and type(value) is not field_type:
        return None
    return (
        None
        if field_type is int and not -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)
        else value
    )


def _iter_writes(data_dir: str, *operations: str) -> Iterator[tuple[dict, dict | None]]:
    writes_by_id = {
        write["write_id"]: write for write in read_export_rows(data_dir, "doc_writes")
    }
    for _, write in sorted(writes_by_id.items()):
        if write["op"] in operations:
            yield write, parse_json_object(write["request"])


def _load_documents(data_dir: str, *paths: str) -> dict[int, dict]:
    return {
        document["doc_id"]: {path: field(document, path) for path in paths}
        for document in read_export_rows(data_dir, "article_docs")
    }


def replay_bulk_write(data_dir: str) -> tuple[list[tuple], Counter]:
    """Replay the bulk write and return the final documents and the write counts by outcome."""
    field_types = {
        "title": str,
        "category": str,
        "metrics.views": int,
        "metrics.likes": int,
    }
    documents = _load_documents(data_dir, *field_types)
    counts = Counter()
    for write, request in _iter_writes(
        data_dir, "insert", "replace", "increment", "upsert", "delete"
    ):
        op, target_id = write["op"], write["doc_id"]
        exists = target_id in documents
        if (request is None and op != "delete") or (op == "insert" and exists):
            counts["failed"] += 1
        elif op == "upsert":
            counts["matched" if exists else "upserted"] += 1
            document = documents.setdefault(target_id, dict.fromkeys(field_types))
            request_fields = {
                name: field(request, name, str) for name in ("title", "category")
            }
            patch = {
                name: text
                for name, text in request_fields.items()
                if text not in (None, document[name])
            }
            counts["modified"] += exists and bool(patch)
            document.update(patch)
        elif op != "insert" and not exists:
            counts["unmatched"] += 1
        elif op == "delete":
            counts["deleted"] += 1
            del documents[target_id]
        elif op == "increment":
            request_fields = {
                f"metrics.{name}": field(request, name, int)
                for name in ("views", "likes")
            }
            incremented = {
                path: (documents[target_id][path] or 0) + amount
                for path, amount in request_fields.items()
                if amount is not None
            }
            if all(-(2**63) <= value < 2**63 for value in incremented.values()):
                counts.update(matched=1, modified=any(request_fields.values()))
                documents[target_id].update(incremented)
            else:
                counts["failed"] += 1
        else:
            counts.update(["matched", "modified"] if exists else ["inserted"])
            documents[target_id] = {
                path: field(request, path, field_type)
                for path, field_type in field_types.items()
            }
    return [
        (doc_id, *document.values()) for doc_id, document in documents.items()
    ], counts


def replay_label_append(data_dir: str) -> list[tuple]:
    """Replay label appends and return each document's final tags, topics and gallery."""
    label_paths = {
        "tag": "metadata.tags",
        "topic": "metadata.topics",
        "image": "media.gallery",
    }
    documents = _load_documents(data_dir, *label_paths.values())
    for write, request in _iter_writes(data_dir, "add_labels"):
        for name, path in label_paths.items():
            label, document = field(request, name, str), documents.get(write["doc_id"])
            if document and label is not None:
                labels = document[path] or []
                if name != "topic" or label not in labels:
                    document[path] = [*labels, label]
    return [(doc_id, *document.values()) for doc_id, document in documents.items()]


def replay_comment_edits(data_dir: str) -> list[tuple]:
    """Replay comment additions and edits and return one row per resulting comment."""
    field_types = {
        "comment_no": int,
        "user_name": str,
        "body": str,
        "likes": int,
        "is_approved": bool,
    }
    editable_fields = ("likes", "is_approved")
    comments_by_doc = {
        doc_id: document["reader_comments"] or []
        for doc_id, document in _load_documents(data_dir, "reader_comments").items()
    }
    for write, request in _iter_writes(data_dir, "add_comment", "edit_comment"):
        if request is None or write["doc_id"] not in comments_by_doc:
            continue
        request_fields = {
            name: field(request, name, field_type, bits=32)
            for name, field_type in field_types.items()
        }
        if write["op"] == "add_comment":
            comments_by_doc[write["doc_id"]].append(
                request_fields | {"created_at": write["received_at"]}
            )
        elif request_fields["comment_no"] is not None:
            patch = {
                name: request_fields[name]
                for name in editable_fields
                if request_fields[name] is not None
            }
            for comment in comments_by_doc[write["doc_id"]]:
                if field(comment, "comment_no") == request_fields["comment_no"]:
                    comment.update(patch)
    output_fields = (
        "comment_no",
        "user_name",
        "body",
        "created_at",
        "likes",
        "is_approved",
    )
    return [
        (doc_id, position, *[field(comment, name) for name in output_fields])
        for doc_id, comments in comments_by_doc.items()
        for position, comment in enumerate(comments, 1)
    ]
