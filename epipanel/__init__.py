"""Build weekly public-health panels from raw feeds, summarize them and model death rates with Spark."""

from epipanel.session import build_session
from epipanel.study import Study

__all__ = ["Study", "build_session"]
__version__ = "0.1.0"
