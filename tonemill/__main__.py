"""Entry point for ``python -m tonemill`` and ``spark-submit``."""

from tonemill.cli import main

if __name__ == "__main__":
    main()
