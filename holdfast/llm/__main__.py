"""Run a corpus operator: ``python -m holdfast.llm COMMAND INPUT OUTPUT``."""

from holdfast.llm.cli import main

if __name__ == "__main__":
    main()
