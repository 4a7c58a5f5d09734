"""Link handling: extension classes and URI encoding of relative paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Extensions shown embedded as a page.
IFRAME_EXTENSIONS = ["html", "htm", "pdf"]
# Extensions shown as code text.
CODE_EXTENSIONS = ["py", "js", "ts", "tsx", "css", "md", "txt", "json", "csv",
                   "yaml", "yml", "ipynb"]

# Characters a URI encoder keeps that Spark's form encoder (url_encode)
# escapes, with the escapes url_encode writes for them.
_RESTORED = {
    "%21": "!", "%7E": "~", "%27": "'", "%28": "(", "%29": ")",
    "%3B": ";", "%2C": ",", "%2F": "/", "%3F": "?", "%3A": ":",
    "%40": "@", "%26": "&", "%3D": "=", "%2B": "+", "%24": "$", "%23": "#",
}


def path_extension(path: Column) -> Column:
    """Lowercased text after the last '.' of the whole path.

    A path without a dot is its own extension, so ``md`` gives ``md`` and a
    trailing dot gives the empty string.
    """
    return F.lower(F.substring_index(path, ".", -1))


def preview_type(path: Column) -> Column:
    """'iframe', 'code' or NULL for a path, decided by its extension."""
    ext = path_extension(path)
    return (F.when(ext.isin(IFRAME_EXTENSIONS), F.lit("iframe"))
            .when(ext.isin(CODE_EXTENSIONS), F.lit("code")))


def encode_uri(path: Column) -> Column:
    """Percent-encode a path like a browser's ``encodeURI``.

    Every character except ``A-Z a-z 0-9 - _ . ! ~ * ' ( ) ; , / ? : @ & = + $ #``
    becomes the upper-case escapes of its UTF-8 bytes.  ``url_encode`` does the
    escaping; its '+' for a space becomes '%20' (a literal '+' was already
    escaped to '%2B'), then the URI punctuation is restored.  Since '%' is
    always escaped to '%25', no restored pattern can arise from the input.
    """
    out = F.replace(F.url_encode(path), F.lit("+"), F.lit("%20"))
    for escape, char in _RESTORED.items():
        out = F.replace(out, F.lit(escape), F.lit(char))
    return out
