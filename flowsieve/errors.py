"""User-actionable errors. The CLI prints them without a stack trace."""


class FlowsieveError(Exception):
    """Base class for all errors raised by this library."""


class InputError(FlowsieveError):
    """An input is missing or invalid."""


class ModelError(FlowsieveError):
    """A model is missing or is incompatible with its preprocessing or the data."""


class TooLargeError(FlowsieveError):
    """An object that must fit in a single process's memory, such as a model, is too large."""
