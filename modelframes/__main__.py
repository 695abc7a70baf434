"""Entry point for running a job with ``python -m modelframes`` or ``spark-submit``."""

from modelframes.cli import main

if __name__ == "__main__":
    main()
