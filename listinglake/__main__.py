"""Entry point for ``python -m listinglake`` and ``spark-submit``."""

from listinglake.cli import main

if __name__ == "__main__":
    main()
