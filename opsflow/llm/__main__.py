from opsflow.llm.commands import main

main()
