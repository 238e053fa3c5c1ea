"""A text generator that calls a hosted language model through the standard chat completions API."""

import json
import os
import time
import urllib.request
from collections.abc import Callable
from dataclasses import dataclass, field
from http import HTTPStatus
from urllib.error import HTTPError

from pyspark.sql import SparkSession

from casewright.operators.generation import GeneratorNotReady

# ChatModel attributes that can be set in the Spark session config, and their types.
SETTING_TYPES = {
    "url": str,
    "model": str,
    "api_key_variable": str,
    "calls_per_minute": float,
    "concurrency": int,
}


def post_json(url: str, body: dict, headers: dict[str, str], timeout: float) -> dict:
    request = urllib.request.Request(
        url, json.dumps(body).encode(), {"Content-Type": "application/json"}
    )
    for name, value in headers.items():
        request.add_unredirected_header(name, value)
    with urllib.request.urlopen(request, timeout=timeout) as response:
        return json.load(response)


@dataclass
class ChatModel:
    """A rate-limited chat client that uses temperature 0 and retries transient errors with exponential backoff.

    Attributes:
        url: the full URL of the chat completions endpoint.
        model: the name of the model to request.
        api_key_variable: the environment variable that holds the API key on the executors. The key itself is never
            serialized with a job.
        calls_per_minute: the provider's rate limit for the whole job.
        concurrency: the number of concurrent calls sharing that limit. Pass the same value as ``max_concurrent_calls``.
    """

    url: str
    model: str
    api_key_variable: str | None = None
    calls_per_minute: float = 60
    concurrency: int = 4
    retries: int = 4
    timeout_seconds: float = 120
    post: Callable[[str, dict, dict[str, str], float], dict] = post_json
    _next_call_at: float = field(default=0.0, init=False, repr=False, compare=False)

    @classmethod
    def from_settings(cls, spark: SparkSession, role: str) -> "ChatModel":
        """Create a model from the Spark config keys ``spark.casewright.<role>.url``, ``.model`` and so on."""
        settings = {
            name: spark.conf.get(f"spark.casewright.{role}.{name}", None)
            for name in SETTING_TYPES
        }
        if not (settings["url"] and settings["model"]):
            raise GeneratorNotReady(
                f"No model is named. Set spark.casewright.{role}.url and .model."
            )
        return cls(
            **{
                name: SETTING_TYPES[name](value)
                for name, value in settings.items()
                if value is not None
            }
        )

    def check_setup(self) -> None:
        if not self.url.startswith(("http://", "https://")):
            raise ValueError(f"{self.url!r} is not an HTTP address")
        if self.api_key_variable and not os.environ.get(self.api_key_variable):
            raise ValueError(
                f"the executors have no key in the variable {self.api_key_variable}"
            )

    def __call__(self, system_message: str, user_message: str) -> str:
        messages = [
            {"role": "system", "content": system_message},
            {"role": "user", "content": user_message},
        ]
        body = {"model": self.model, "messages": messages, "temperature": 0}
        headers = (
            {"Authorization": f"Bearer {os.environ[self.api_key_variable]}"}
            if self.api_key_variable
            else {}
        )
        for attempt in range(self.retries):
            try:
                return self._ask(body, headers)
            except OSError as error:
                if not _is_transient(error):
                    raise
                self._next_call_at = time.time() + max(
                    _get_retry_after_seconds(error), self._spacing * 2**attempt
                )
        return self._ask(body, headers)

    @property
    def _spacing(self) -> float:
        return 60 * self.concurrency / self.calls_per_minute

    def _ask(self, body: dict, headers: dict[str, str]) -> str:
        time.sleep(max(0.0, self._next_call_at - time.time()))
        self._next_call_at = time.time() + self._spacing
        return self.post(self.url, body, headers, self.timeout_seconds)["choices"][0][
            "message"
        ]["content"]


def _is_transient(error: OSError) -> bool:
    if not isinstance(error, HTTPError):
        return True
    return (
        error.code == HTTPStatus.TOO_MANY_REQUESTS
        or error.code >= HTTPStatus.INTERNAL_SERVER_ERROR
    )


def _get_retry_after_seconds(error: OSError) -> float:
    seconds = (getattr(error, "headers", None) or {}).get("Retry-After", "")
    return float(seconds) if seconds.isdecimal() else 0.0
