"""Run a text operator with ``python -m modelframes.llm``, or pass this file to ``spark-submit``."""

from modelframes.llm.cli import main

if __name__ == "__main__":
    main()
