"""Entry point for ``spark-submit`` and ``python -m featuresieve``."""

from featuresieve.cli import main

if __name__ == "__main__":
    main()
