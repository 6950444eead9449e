"""A deterministic stand-in for a language model, made up for the tests.

It reads the text it needs out of the request's messages, so a wrong prompt
gives a wrong reply.  By row key k (an integer id):

* inject, pass 1: k % 7 == 0 is rejected; otherwise ``[<type>] <translation>``
* inject, pass 2 and later: k % 49 == 0 is rejected; otherwise as pass 1
* back-translate: k % 23 == 0 is rejected; otherwise the words reversed
* judge: k % 29 == 0 is rejected; k % 11 == 0 answers ``no idea``; otherwise
  rating j is ``1 + (k // (j + 1)) % 5``, joined by tab, comma or space for
  k % 3 == 0, 1, 2
* any task: k % 5 == 0 fails once with a retryable error
"""

from __future__ import annotations

import uuid

from errata.operators.inference import PermanentModelError, RetryableModelError


def _line_value(text: str, label: str) -> str:
    for line in text.split("\n"):
        if line.startswith(label):
            return line[len(label):]
    raise AssertionError(f"prompt lacks {label!r}")


class DoubleModel:
    def client(self):
        def answer(req: dict) -> str:
            k = int(req["key"])
            if k % 5 == 0 and req["attempt"] == 1:
                raise RetryableModelError("transient")
            user = req["messages"][-1]["content"]
            task = req["task"]
            if task in ("inject", "reinject"):
                if k % (7 if req["pass"] == 1 else 49) == 0:
                    raise PermanentModelError("rejected")
                assert req["messages"][0]["role"] == "system"
                return f"[{_line_value(user, 'Error type: ')}] {_line_value(user, 'Translation (German): ')}"
            if task == "backtranslate":
                if k % 23 == 0:
                    raise PermanentModelError("rejected")
                german = user.split("German text:\n", 1)[1]
                return " ".join(reversed(german.split(" ")))
            if task == "judge":
                if k % 29 == 0:
                    raise PermanentModelError("rejected")
                if k % 11 == 0:
                    return "no idea"
                sep = ("\t", ",", " ")[k % 3]
                return sep.join(str(1 + (k // (j + 1)) % 5) for j in range(5))
            raise AssertionError(task)
        return answer


class AlwaysRetryable:
    def client(self):
        def answer(req):
            raise RetryableModelError("busy")
        return answer


class CountingModel:
    """Made-up replies; every request leaves a file, so that the test can count them."""

    def __init__(self, folder):
        self.folder = folder

    def client(self):
        def answer(request):
            open(f"{self.folder}/{uuid.uuid4().hex}", "w").close()
            return "1 2 3 4 5" if request["task"] == "judge" else "made-up back-translation"
        return answer
