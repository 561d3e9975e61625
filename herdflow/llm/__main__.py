from herdflow.llm.cli import main

main()
