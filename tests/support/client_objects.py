"""Encrypt and decrypt objects in the S3 encryption client formats using OpenSSL."""

import base64
import os

from tests.support import aes
from tests.support.model import canonical, parse_descriptor
from tests.support.rows import OLD_KEY, b64, plain, secret

GCM = "AES/GCM/NoPadding"
FORMATS = ("V1", "V2", "V2_GCM")


def client_object(key, plaintext, format, kek=None, **metadata):
    kek = kek or secret(OLD_KEY)
    data_key = os.urandom(32)
    mode, iv = ("cbc", os.urandom(16)) if format == "V1" else ("gcm", os.urandom(12))
    if format == "V1":
        envelope = {"x-amz-key": b64(aes.cipher("ecb", True, kek, data_key))}
    else:
        wrap_algorithm, wrapped_key = {
            "V2": ("AESWrap", aes.cipher("wrap", True, kek, data_key)),
            "V2_GCM": ("AES/GCM", aes.encrypt(kek, data_key, GCM.encode())),
        }[format]
        envelope = {"x-amz-key-v2": b64(wrapped_key), "x-amz-wrap-alg": wrap_algorithm}
        envelope |= {"x-amz-cek-alg": GCM, "x-amz-tag-len": "128"}
    envelope |= {
        "x-amz-iv": b64(iv),
        "x-amz-matdesc": canonical(OLD_KEY),
        "x-amz-unencrypted-content-length": str(len(plaintext)),
    }
    ciphertext = aes.cipher(mode, True, data_key, plaintext, iv)
    return plain(key, ciphertext, user_metadata=envelope | metadata)


def decrypt_client_object(metadata, ciphertext, kek=None):
    kek = kek or secret(parse_descriptor(metadata["x-amz-matdesc"]))
    iv = base64.b64decode(metadata["x-amz-iv"], validate=True)
    if "x-amz-key" in metadata:
        wrapped_key = base64.b64decode(metadata["x-amz-key"], validate=True)
        return aes.cipher(
            "cbc", False, aes.cipher("ecb", False, kek, wrapped_key), ciphertext, iv
        )
    wrapped_key = base64.b64decode(metadata["x-amz-key-v2"], validate=True)
    if metadata["x-amz-wrap-alg"] == "AESWrap":
        return aes.cipher(
            "gcm", False, aes.cipher("wrap", False, kek, wrapped_key), ciphertext, iv
        )
    return aes.cipher(
        "gcm", False, aes.decrypt(kek, wrapped_key, GCM.encode()), ciphertext, iv
    )
