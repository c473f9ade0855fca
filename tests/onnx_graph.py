"""A minimal ONNX classifier, encoded directly in protobuf wire format to avoid an exporter dependency."""

import numpy as np

_FLOAT, _INT64, _INT_ATTRIBUTE = 1, 7, 2


def build_softmax_classifier(weights: np.ndarray) -> bytes:
    """Return a serialized ONNX model with outputs ``argmax(p)`` and ``p = softmax(x @ weights)``."""
    weights_tensor = _encode_message(
        *((1, dim) for dim in weights.shape),
        (2, _FLOAT),
        (8, "w"),
        (9, weights.astype("<f4").tobytes())
    )
    graph = _encode_message(
        (1, _encode_node("MatMul", ["x", "w"], "z")),
        (1, _encode_node("Softmax", ["z"], "p")),
        (1, _encode_node("ArgMax", ["p"], "label", axis=1, keepdims=0)),
        (2, "classifier"),
        (5, weights_tensor),
        (11, _encode_value_info("x", _FLOAT)),
        (12, _encode_value_info("label", _INT64)),
        (12, _encode_value_info("p", _FLOAT)),
    )
    return _encode_message((1, 8), (7, graph), (8, _encode_message((2, 13))))


def _encode_node(
    op_type: str, inputs: list[str], output: str, **attributes: int
) -> bytes:
    attribute_fields = (
        (5, _encode_message((1, name), (3, value), (20, _INT_ATTRIBUTE)))
        for name, value in attributes.items()
    )
    return _encode_message(
        *((1, name) for name in inputs), (2, output), (4, op_type), *attribute_fields
    )


def _encode_value_info(name: str, element_type: int) -> bytes:
    return _encode_message(
        (1, name), (2, _encode_message((1, _encode_message((1, element_type)))))
    )


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(payload))
                + payload
            )
    return encoded


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value % 128 + 128]) + _encode_varint(value // 128)
    )
