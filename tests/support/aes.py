"""OpenSSL AES bindings for verifying Spark output against an independent implementation."""

import ctypes
import ctypes.util
import os

_GET_TAG, _SET_TAG, _ALLOW_WRAP = 0x10, 0x11, 0x1
_openssl = ctypes.CDLL(ctypes.util.find_library("crypto"))


def _pointer(function_name: str) -> ctypes.c_void_p:
    getattr(_openssl, function_name).restype = ctypes.c_void_p
    return ctypes.c_void_p(getattr(_openssl, function_name)())


def cipher(mode, encrypting, key, data, iv=None, aad=b""):
    """Encrypt or decrypt with AES in ``ecb``, ``cbc``, ``wrap`` or ``gcm`` mode.

    In GCM mode, the authentication tag follows the ciphertext. Return ``None`` on failure.
    """
    if len(key) not in (16, 24, 32):
        return None
    context = _pointer("EVP_CIPHER_CTX_new")
    size = ctypes.c_int()
    try:
        algorithm = _pointer(f"EVP_aes_{len(key) * 8}_{mode}")
        _openssl.EVP_CIPHER_CTX_set_flags(context, _ALLOW_WRAP)
        _openssl.EVP_CipherInit_ex(context, algorithm, None, key, iv, int(encrypting))
        if mode == "gcm" and not encrypting:
            data, tag = data[:-16], data[-16:]
            _openssl.EVP_CIPHER_CTX_ctrl(context, _SET_TAG, 16, tag)
        if aad:
            _openssl.EVP_CipherUpdate(context, None, ctypes.byref(size), aad, len(aad))
        buffer = ctypes.create_string_buffer(len(data) + 32)
        status = _openssl.EVP_CipherUpdate(
            context, buffer, ctypes.byref(size), data, len(data)
        )
        result = buffer.raw[: size.value]
        if (
            status != 1
            or _openssl.EVP_CipherFinal_ex(context, buffer, ctypes.byref(size)) != 1
        ):
            _openssl.ERR_clear_error()
            return None
        result += buffer.raw[: size.value]
        if mode == "gcm" and encrypting:
            _openssl.EVP_CIPHER_CTX_ctrl(context, _GET_TAG, 16, buffer)
            result += buffer.raw[:16]
        return result
    finally:
        _openssl.EVP_CIPHER_CTX_free(context)


def encrypt(key, plaintext, aad=b"", iv=None):
    iv = iv or os.urandom(12)
    return iv + cipher("gcm", True, key, plaintext, iv, aad)


def decrypt(key, ciphertext, aad=b""):
    if key is None or ciphertext is None or len(ciphertext) < 28:
        return None
    return cipher(
        "gcm", False, key, bytes(ciphertext[12:]), bytes(ciphertext[:12]), aad
    )
